"""Main text extraction from web pages using a conditional random field (CRF) on the DOM tree.

Each node has a binary state: content or boilerplate. Its features give it a unary score, and a
pairwise potential links it to its parent, so a short line inside an article is kept and a long one
inside a sidebar is dropped. Belief propagation gives each text block's exact content probability.

Training maximises the likelihood of the block labels, treating element states as latent. Pages with
and without main content markup rely on different evidence, so each group has its own weights. The
training data is augmented with copies of each page with its markup cues removed, and optionally
with a copy in another layout, whose labels are independent of the names that the features use.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from forecourt.llm.arrays import as_lists, lengths_to_offsets
from forecourt.llm.columns import map_text_batches
from forecourt.llm.dom import Cue, NodeKind, parse
from forecourt.llm.page_layouts import render_page
from forecourt.llm.sampling import bounded_sample
from forecourt.llm.tree_model import Forest
from forecourt.sources.workspace import stage

MAX_PAGES = 400
MAX_PAGE_BYTES = 16 << 20
CHUNK_BYTES = 1 << 20

TRAINING_STEPS = 60
LEARNING_RATE = 0.5

# Variance of the Gaussian prior on each weight.
PRIOR_VARIANCE = 0.25

# Node features and their prior weights, used for both initialisation and regularisation.
PRIOR_WEIGHTS = {
    "is_block": -1.0,
    "in_main": 8.0,
    "in_named_content": 2.0,
    "outside_content": -7.0,
    "in_furniture": -12.0,
    "is_hinted": -1.0,
    "hinted_link_share": -6.0,
    "in_teaser": -3.0,
    "beside_title": 0.5,
    "far_from_title": -0.5,
    "block_length": 1.0,
    "ends_sentence": 0.5,
    "link_share": -3.0,
    "paragraph_link_share": -0.5,
    "share_of_page": 0.0,
    "is_paragraph": 1.0,
    "is_heading": 1.0,
    "is_item": 0.0,
    "is_box": 0.0,
}

# Prior pairwise potential for a node in the same state as its parent.
PRIOR_AGREEMENT = 1.5

# Weight of text outside paragraphs when locating the body text for a heading.
LOOSE_TEXT_WEIGHT = 0.1

SENTENCE_ENDS = (".", "!", "?", "。")

# Log-odds large enough to clamp a labelled block to its observed state.
CERTAIN_LOG_ODDS = 100.0


@dataclass(frozen=True)
class ContentModel:
    """Feature weights for unmarked and marked pages, and a 2 x 2 potential per child node kind."""

    weights: np.ndarray = field(
        default_factory=lambda: np.array([[*PRIOR_WEIGHTS.values()]] * 2)
    )
    potentials: np.ndarray = field(
        default_factory=lambda: np.array([PRIOR_AGREEMENT * np.eye(2)] * len(NodeKind))
    )


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks whose content probability exceeds 0.5.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A line break element ends a block. Null, empty or
    boilerplate-only pages produce an empty string, and malformed HTML is parsed best-effort. Rows
    are processed independently, without truncation or deduplication. An existing ``text`` column
    is replaced. Empty input returns no rows.
    """

    def extract(html: pa.Array) -> pa.Array:
        trees = _NodeArrays(html)
        return trees.joined(_NodeFeatures(trees).marginals(model)[0] > 0.5)

    return pages.withColumn(
        "text", map_text_batches(extract, "html", "string", CHUNK_BYTES)
    )


def label_by_markup(
    pages: DataFrame, max_pages: int = MAX_PAGES, max_bytes: int = MAX_PAGE_BYTES
) -> DataFrame:
    """Weakly label a bounded sample of an unlabelled crawl, returning ``html`` and ``main_text``.

    The label is the text inside the page's article or main element, excluding boilerplate. It is
    null for pages with no such text.
    """

    def extract_marked_text(html: pa.Array) -> pa.Array:
        trees = _NodeArrays(html)
        regions = _PageRegions(trees, trees.cues)
        return pc.if_else(
            regions.is_marked[trees.forest.roots], trees.joined(regions.main), None
        )

    sample = bounded_sample(pages.select("html"), "html", max_pages, max_bytes)
    return stage(
        sample.withColumn(
            "main_text", map_text_batches(extract_marked_text, "html", "string")
        )
    )


def fit_content_model(
    labelled_df: DataFrame,
    max_pages: int = MAX_PAGES,
    max_bytes: int = MAX_PAGE_BYTES,
    frames: Sequence[str] = (),
) -> ContentModel:
    """Train on at most ``max_pages`` distinct pages and at most ``max_bytes`` of ``html``.

    A block is labelled as content if it matches a line of the page's ``main_text``. Rows with a
    null in either column are dropped, and with no examples the model keeps its prior weights. If
    ``frames`` (see ``page_layouts``) are given, each main text is also rendered in one of them as
    an additional training example.
    """
    labelled_df = labelled_df.select(
        make_valid_utf8("html").alias("html"), "main_text"
    ).dropna()
    sample = (
        bounded_sample(labelled_df, "html", max_pages, max_bytes)
        .toArrow()
        .sort_by("html")
    )
    return _fit_model(
        sample["html"].to_pylist(), sample["main_text"].to_pylist(), frames
    )


def _fit_model(
    pages: list[str], main_texts: list[str], frames: Sequence[str]
) -> ContentModel:
    model, prior = ContentModel(), ContentModel()
    if not pages:
        return model
    trees, main_lines = _NodeArrays(pa.array(pages)), [
        text.split("\n") for text in main_texts
    ]
    evidence = trees.known_states(main_lines)
    views = [
        (_NodeFeatures(trees), evidence),
        (_NodeFeatures(trees, with_cues=False), evidence),
        (_NodeFeatures(trees, with_cues=False, with_tags=False), evidence),
    ]
    if frames and (main_lines := [lines for lines in main_lines if any(lines)]):
        filler = [line for lines in main_lines for line in lines]
        rng = Random(0)
        augmented_pages = [
            render_page(lines, filler, rng.choice(frames), rng) for lines in main_lines
        ]
        trees = _NodeArrays(pa.array(augmented_pages))
        views.append((_NodeFeatures(trees), trees.known_states(main_lines)))

    squared_grad_sums = dict.fromkeys(vars(model), 1e-9)
    for _ in range(TRAINING_STEPS):
        gradients = [
            view.likelihood_gradient(model, evidence) for view, evidence in views
        ]
        for name, values in vars(model).items():
            gradient = sum(view_gradient[name] for view_gradient in gradients)
            gradient -= (values - getattr(prior, name)) / PRIOR_VARIANCE
            squared_grad_sums[name] += gradient**2
            values += LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[name])
    return model


class _NodeArrays:
    """DOM nodes for a batch of pages in columnar form, with one array per property."""

    def __init__(self, html: pa.Array):
        parsed = [parse(page) for page in html.to_pylist()]
        *numeric_columns, self.texts = zip(
            *(node for nodes in parsed for node in nodes)
        )
        parents, depths, self.kinds, self.cues, self.link_chars = (
            np.fromiter(column, int) for column in numeric_columns
        )
        self.bounds = lengths_to_offsets([len(nodes) for nodes in parsed])
        self.pages = np.arange(len(parsed)).repeat(np.diff(self.bounds))
        self.forest = Forest(parents + self.bounds[self.pages], depths)
        self.chars = np.fromiter(map(len, self.texts), int)

    def inside(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node, or any of its ancestors, is selected by ``mask``."""
        return self.forest.path_sums(mask) > 0

    def chars_in(self, mask: np.ndarray | bool) -> np.ndarray:
        """Return, for each node, the character count of the selected nodes on its page."""
        return np.bincount(self.pages, self.chars * mask)[self.pages]

    def known_states(self, main_lines: list[list[str]]) -> np.ndarray:
        """Return scores clamping blocks in ``main_lines`` to content and others to boilerplate."""
        line_sets = [set(lines) for lines in main_lines]
        is_content = [
            text in line_sets[page] for text, page in zip(self.texts, self.pages)
        ]
        return np.where(is_content, CERTAIN_LOG_ODDS, -CERTAIN_LOG_ODDS) * (
            self.kinds == NodeKind.TEXT
        )

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum value on its page."""
        return np.maximum.reduceat(values, self.bounds[:-1])[self.pages]

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join each page's selected text blocks with newlines."""
        block_indices = np.flatnonzero(mask & (self.kinds == NodeKind.TEXT))
        lines = pa.array(
            [self.texts[node] for node in block_indices.tolist()], pa.string()
        )
        return pc.binary_join(
            as_lists(lines, block_indices.searchsorted(self.bounds)), "\n"
        )


class _PageRegions:
    """Boolean masks that assign nodes to page regions based on markup cues.

    Attributes:
        furniture: inside boilerplate such as a menu, sidebar or comment section.
        teaser: inside an article that is secondary to the page's main text.
        main: inside the page's article or main element, excluding boilerplate and teasers.
        is_marked: on a page that has text in ``main``.
        content: ``main`` or, on unmarked pages, inside containers named as content, provided they
            contain most of the text.
        hinted: inside an element whose name suggests boilerplate.
        titled: inside the smallest container with a main heading and a quarter of the body text.
    """

    def __init__(self, trees: _NodeArrays, cues: np.ndarray):
        inside = trees.inside
        chars_in = trees.chars_in
        sums = trees.forest.subtree_sums

        def has_cue(cue: int) -> np.ndarray:
            return cues & cue != 0

        is_excluded = inside(has_cue(Cue.APART) & (sums(has_cue(Cue.MAIN)) == 0))
        is_article = has_cue(Cue.ARTICLE) & ~is_excluded
        is_title = has_cue(Cue.TITLE) & ~is_excluded
        non_link_chars = trees.chars - trees.link_chars
        contains_title = sums(is_title) > 0

        # A container that wraps the main text is not boilerplate, regardless of its name.
        subtree_chars = sums(non_link_chars * ~is_excluded)
        contains_cue = contains_title | (
            sums(is_article | has_cue(Cue.CONTENT_NAME)) > 0
        )
        is_wrapper = contains_cue & (
            2 * subtree_chars > trees.page_maximum(subtree_chars)
        )
        is_wrapper |= sums(has_cue(Cue.MAIN) | is_article & contains_title) > 0
        self.furniture = is_excluded | inside(has_cue(Cue.FURNITURE) & ~is_wrapper)
        self.hinted = inside(has_cue(Cue.HINT) & ~is_wrapper)

        # An article without a main heading is a teaser if another has one, or if it is small.
        subtree_chars = sums(non_link_chars * ~self.furniture)
        is_title = is_title & ~self.furniture
        contains_title = sums(is_title) > 0
        body_chars = non_link_chars * ~(self.furniture | inside(is_title))
        is_lead = is_article & contains_title & (sums(body_chars) > 0)
        is_small = 2 * subtree_chars < trees.page_maximum(subtree_chars * is_article)
        is_small |= 2 * chars_in(
            inside(is_article) & ~self.furniture
        ) < trees.page_maximum(subtree_chars)
        is_outside_lead = trees.page_maximum(is_lead) & ~inside(is_lead)
        self.teaser = inside(
            is_article & ~contains_title & (is_small | is_outside_lead)
        )

        # Prefer an article over its enclosing main element, unless it is only a small part of it.
        is_candidate = ~self.furniture & ~self.teaser
        outer = inside(is_article | has_cue(Cue.MAIN)) & is_candidate
        inner = inside(is_article) & is_candidate
        prefer_article = trees.page_maximum(is_lead) | (
            2 * chars_in(inner) > chars_in(outer)
        )
        self.main = np.where(prefer_article, inner, outer)
        self.is_marked = chars_in(self.main) > 0

        named_content = inside(has_cue(Cue.CONTENT_NAME)) & is_candidate
        named_content &= 2 * chars_in(named_content) > chars_in(is_candidate)
        self.content = np.where(self.is_marked, self.main, named_content)

        weight = np.where(
            inside(trees.kinds == NodeKind.PARAGRAPH), 1, LOOSE_TEXT_WEIGHT
        )
        subtree_chars = sums(body_chars * is_candidate * weight)
        has_title_and_body = contains_title & (
            4 * subtree_chars > trees.page_maximum(subtree_chars)
        )
        self.titled = inside(has_title_and_body & (sums(has_title_and_body) == 1))


class _NodeFeatures:
    """Per-node feature matrix. With cues and tags disabled, elements act as generic containers."""

    def __init__(
        self, trees: _NodeArrays, with_cues: bool = True, with_tags: bool = True
    ):
        forest = trees.forest
        is_block = trees.kinds == NodeKind.TEXT
        kinds = np.where(with_tags | is_block, trees.kinds, NodeKind.BOX)
        regions = _PageRegions(
            trees, trees.cues if with_cues else trees.cues & Cue.TITLE * with_tags
        )
        self._forest = forest
        self._kinds = kinds
        self._is_marked = regions.is_marked

        chars = forest.subtree_sums(trees.chars)
        link_chars = forest.subtree_sums(trees.link_chars)
        in_paragraph = trees.inside(kinds == NodeKind.PARAGRAPH)
        has_no_content = forest.subtree_sums(regions.content) == 0
        features = {
            "is_block": is_block,
            "in_main": regions.main,
            "in_named_content": regions.content & ~regions.is_marked,
            "outside_content": has_no_content & (trees.chars_in(regions.content) > 0),
            "in_furniture": regions.furniture,
            "is_hinted": regions.hinted & (trees.cues & Cue.HINT != 0),
            "hinted_link_share": regions.hinted * link_chars / chars.clip(min=1),
            "in_teaser": regions.teaser,
            "beside_title": regions.titled & is_block,
            "far_from_title": ~regions.titled
            & is_block
            & trees.page_maximum(regions.titled),
            "block_length": is_block * np.tanh(np.log((trees.chars + 1) / 60)),
            "ends_sentence": np.array(
                [text.endswith(SENTENCE_ENDS) for text in trees.texts]
            ),
            "link_share": ~in_paragraph * link_chars / chars.clip(min=1),
            "paragraph_link_share": in_paragraph * link_chars / chars.clip(min=1),
            "share_of_page": chars / trees.chars_in(True).clip(min=1),
            "is_paragraph": kinds == NodeKind.PARAGRAPH,
            "is_heading": kinds == NodeKind.HEADING,
            "is_item": kinds == NodeKind.ITEM,
            "is_box": kinds == NodeKind.BOX,
        }
        self._features = np.column_stack([features[name] for name in PRIOR_WEIGHTS])

    def marginals(
        self, model: ContentModel, evidence: np.ndarray | float = 0.0
    ) -> tuple:
        """Return ``Forest.marginals`` with ``evidence`` added to the unary scores."""
        unmarked_scores, marked_scores = model.weights @ self._features.T
        scores = np.where(self._is_marked, marked_scores, unmarked_scores) + evidence
        return self._forest.marginals(scores, model.potentials[self._kinds])

    def likelihood_gradient(
        self, model: ContentModel, evidence: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the log-likelihood gradient: clamped minus unclamped feature expectations."""
        node_deltas, edge_deltas = map(
            np.subtract, self.marginals(model, evidence), self.marginals(model)
        )
        return {
            "weights": (np.array([~self._is_marked, self._is_marked]) * node_deltas)
            @ self._features,
            "potentials": np.array(
                [edge_deltas[self._kinds == kind].sum(axis=0) for kind in NodeKind]
            ),
        }
