"""Classify URLs as allowed or blocked using rules, with a character n-gram model as fallback.

One variable-order Markov model over UTF-8 bytes is trained on accepted URLs and another on rejected
URLs. Contexts span up to ``ORDER`` bytes, backing off to shorter ones where data is sparse, and
each is interpolated with the next shorter context (Witten-Bell smoothing). A URL's score is the
per-symbol log-likelihood ratio. The score threshold is calibrated on held-out hosts, because URLs
that match no rule mostly come from hosts not seen in training.

Model size grows with the training data. The most frequent contexts are broadcast; the rest are
stored in a table and joined to the URL n-grams. Both paths produce the same scores.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    lower,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from forecourt.llm.arrays import (
    as_lists,
    as_structs,
    lengths_to_offsets,
    flatten_bytes,
    find_sorted_indices,
    pieces,
    concat_ranges,
)
from forecourt.llm.calibration import find_best_thresholds
from forecourt.llm.columns import map_text_batches, join_lookup, with_struct_fields
from forecourt.llm.sharing import share
from forecourt.operators.joins import skew_safe_join
from forecourt.session import run_concurrently
from forecourt.sources.workspace import stage

ALLOW, BLOCK = "allow", "block"

ORDER = 5

# An n-gram is packed into one integer with this many bits per symbol, last symbol in the low bits.
# Bytes map to symbols 1 to 256, so n-grams of different lengths never collide. BOUNDARY_SYMBOL pads
# both ends of a URL.
SYMBOL_BITS = 9
BOUNDARY_SYMBOL = 257

# A model includes every n-gram seen at least MIN_COUNT times. At most MAX_NGRAMS are kept in
# memory: those of the most frequent contexts, selected in whole tiers of similar frequency.
MAX_NGRAMS = 500_000
MIN_COUNT = 2
TIERS_PER_DOUBLING = 8

# One in this many hosts is held out, with all its URLs, for threshold calibration.
CALIBRATION_ONE_IN = 5

BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and the path, as in ``example.org/es/``."""
        return self.host + self.path


@dataclass(frozen=True)
class MarkovModel:
    """An interpolated variable-order Markov model.

    ``P(symbol | context) = share(n-gram) + backoff(context) * P(symbol | shorter context)``.

    The key arrays are sorted. The last elements of ``shares`` and ``backoffs`` are the defaults for
    unknown keys. If a context is in memory, so are all its n-grams and shorter contexts. Every other
    context is a row of ``stored``: the ``context``, its ``backoff`` and its ``shares`` by n-gram.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray
    stored: DataFrame | None = None

    @property
    def is_empty(self) -> bool:
        """Whether no n-gram reached ``MIN_COUNT``."""
        return not len(self.grams) and self.stored is None

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return log P(last symbol | longest in-memory context) for each n-gram."""
        probability = np.full(len(ngrams), 1 / BOUNDARY_SYMBOL)
        for mask in _suffix_masks():
            probability *= self.backoffs[
                find_sorted_indices(self.contexts, (ngrams & mask) >> SYMBOL_BITS)
            ]
            probability += self.shares[find_sorted_indices(self.grams, ngrams & mask)]
        return np.log(probability)

    def open_suffixes(self, ngrams: np.ndarray) -> pa.ListArray:
        """Return each n-gram's suffixes whose contexts are not in memory and may be in ``stored``."""
        suffixes = ngrams[:, None] & np.array(_suffix_masks())
        needs_lookup = find_sorted_indices(self.contexts, suffixes >> SYMBOL_BITS) < 0
        return as_lists(
            suffixes[needs_lookup], lengths_to_offsets(needs_lookup.sum(axis=1))
        )


@dataclass(frozen=True)
class UrlModel:
    """Models of accepted and rejected URLs, and the minimum score at which a URL is blocked."""

    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float = 0.0

    @property
    def is_in_memory(self) -> bool:
        """Whether both models are entirely in memory."""
        return self.accepted.stored is None and self.rejected.stored is None

    def scores(self, urls: pa.Array) -> pa.Array:
        """Return log P(rejected) - log P(accepted), averaged over each URL's symbols."""
        if not self.is_in_memory:
            raise ValueError("part of this model is a table; score with judge_urls")
        ngrams, offsets = _extract_ngrams(urls)
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        log_ratios = self.rejected.log_probabilities(
            distinct
        ) - self.accepted.log_probabilities(distinct)
        return pa.array(
            np.add.reduceat(log_ratios[inverse], offsets[:-1]) / np.diff(offsets)
        )


def apply_url_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the longest matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and has A-Z lowercased. Host and path are empty if the URL is
    null or has no ``://``. ``rule`` and ``verdict`` are null if no rule matches. Among matches of
    equal length, the first listed takes precedence.
    """
    url_pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (
        coalesce(regexp_extract("url", url_pattern, group), lit("")) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    pages = with_struct_fields(pages, struct(host.alias("host"), path.alias("path")))

    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        outcome = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), outcome)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(
        pages, coalesce(*map(match_rule, longest_first), no_match)
    )


def fit_url_model(labeled_urls: DataFrame, max_grams: int = MAX_NGRAMS) -> UrlModel:
    """Fit a model on every ``url`` whose ``verdict`` is allow or block, including duplicates.

    The threshold is tuned on models trained without the calibration hosts; the final models include
    those hosts. It defaults to 0 if there are too few calibration URLs. If either class is missing,
    there is nothing to compare and the model blocks nothing. ``max_grams`` limits the n-grams each
    model keeps in memory and does not affect scores.
    """
    examples = labeled_urls.where(col("verdict").isin(ALLOW, BLOCK)).select(
        _normalise_url().alias("text"), (col("verdict") == BLOCK).alias("label")
    )
    host = regexp_extract("text", "^[^/?#]*", 0)
    held_out = pmod(xxhash64(host), lit(CALIBRATION_ONE_IN)) == 0
    examples = examples.withColumn("held_out", held_out)
    suffixes = array([col("gram").bitwiseAND(mask) for mask in _suffix_masks()])
    counts = stage(
        examples.mapInArrow(
            _count_ngrams, "label boolean, held_out boolean, gram long, n long"
        )
        .withColumn("gram", explode(suffixes))
        .groupBy("label", "held_out", "gram")
        .agg(F.sum("n").alias("n"))
    )

    predicates = [
        "NOT label",
        "label",
        "NOT label AND NOT held_out",
        "label AND NOT held_out",
    ]
    fit_jobs = [
        partial(_build_markov_model, counts.where(predicate), max_grams)
        for predicate in predicates
    ]
    accepted, rejected, *train_split_models = run_concurrently(
        labeled_urls.sparkSession, *fit_jobs
    )
    if accepted.is_empty or rejected.is_empty:
        return UrlModel(accepted, rejected, threshold=np.inf)
    calibration_model = UrlModel(*train_split_models)
    scored = _with_score(examples.where("held_out"), calibration_model, col("text"))
    best = find_best_thresholds(scored, [], usual=0.0).first()
    return UrlModel(accepted, rejected, best.threshold if best else 0.0)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel | None = None
) -> DataFrame:
    """Add the ``apply_url_rules`` columns and a ``score``, using the model if no rule matches.

    If ``model`` is omitted, one is fitted on all pages that match a rule. Each row is classified
    only by its full URL, with null treated as empty. Duplicate rows are preserved, existing columns
    with the output names are overwritten, and empty input gives empty output.
    """
    labeled = apply_url_rules(pages, rules)
    model = model or fit_url_model(labeled)
    scored = _with_score(labeled, model, _normalise_url())
    prediction = when(col("score") >= model.threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", prediction))


def _normalise_url() -> Column:
    """Strip the scheme from ``url`` and lowercase the rest."""
    return lower(regexp_replace(coalesce("url", lit("")), r"^[A-Za-z]+://", ""))


def _with_score(pages: DataFrame, model: UrlModel, text: Column) -> DataFrame:
    if not model.is_in_memory:
        text = make_valid_utf8(text)
        return join_lookup(
            pages, text, _score_via_join(pages.select(text.alias("text")), model)
        )
    broadcast_model = share(pages.sparkSession, model)
    score = map_text_batches(
        lambda urls: broadcast_model.value.scores(urls), text, "double", BATCH_BYTES
    )
    return with_struct_fields(pages, struct(score.alias("score")))


def _score_via_join(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Return a lookup table with each distinct ``text`` as ``key`` and its ``score``."""
    # Materialise so the generated IDs are stable. N-gram rows carry the URL's ID instead of its text.
    urls = stage(urls.distinct().withColumn("number", monotonically_increasing_id()))
    counts = urls.mapInArrow(_count_ngrams, "number long, gram long, n long")
    ngrams = stage(counts.select("gram").distinct())
    accepted = _with_log_probabilities(ngrams, model.accepted).toDF("gram", "accepted")
    rejected = _with_log_probabilities(ngrams, model.rejected).toDF("gram", "rejected")
    log_ratios = accepted.join(rejected, "gram").selectExpr(
        "gram", "rejected - accepted AS gain"
    )
    scores = (
        skew_safe_join(counts, log_ratios, ["gram"], "inner")
        .groupBy("number")
        .agg((F.sum(col("n") * col("gain")) / F.sum("n")).alias("score"))
    )
    return urls.join(scores, "number").select(col("text").alias("key"), "score")


def _with_log_probabilities(ngrams: DataFrame, model: MarkovModel) -> DataFrame:
    """Compute each ``gram``'s ``log_probability`` using both in-memory and stored contexts."""
    broadcast_model = share(ngrams.sparkSession, replace(model, stored=None))

    def score_in_memory(column: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        keys = column.to_numpy()
        return as_structs(
            log_probability=local_model.log_probabilities(keys),
            open=local_model.open_suffixes(keys),
        )

    score_udf = arrow_udf(
        score_in_memory, "struct<log_probability: double, open: array<long>>"
    )
    partial_scores = with_struct_fields(ngrams, score_udf("gram"))
    if model.stored is None:
        return partial_scores.drop("open")

    # Longer suffixes encode to larger integers, so the sorted steps continue the interpolation
    # from the longest in-memory context.
    stored_steps = (
        partial_scores.select("gram", explode("open").alias("suffix"))
        .join(model.stored, shiftright("suffix", SYMBOL_BITS) == col("context"))
        .withColumn("share", coalesce(try_element_at("shares", "suffix"), lit(0.0)))
        .groupBy("gram")
        .agg(
            sort_array(collect_list(struct("suffix", "share", "backoff"))).alias(
                "steps"
            )
        )
    )
    probability = aggregate(
        "steps",
        exp("log_probability"),
        lambda acc, step: step.share + step.backoff * acc,
    )
    log_prob = coalesce(log(probability), "log_probability")
    return partial_scores.join(stored_steps, "gram", "left").select(
        "gram", log_prob.alias("log_probability")
    )


def _suffix_masks() -> list[int]:
    return [(1 << SYMBOL_BITS * length) - 1 for length in range(1, ORDER + 2)]


def _extract_ngrams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest n-gram ending at each byte and end-of-URL marker, plus per-URL offsets."""
    data, offsets = flatten_bytes(urls)
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + ORDER + 1) + ORDER
    symbols = np.full(starts[-1], BOUNDARY_SYMBOL)
    symbols[concat_ranges(starts[:-1], lengths)] = data.astype(int) + 1
    ends = concat_ranges(starts[:-1], lengths + 1)
    ngrams = sum(symbols[ends - lag] << SYMBOL_BITS * lag for lag in range(ORDER + 1))
    return ngrams, lengths_to_offsets(lengths + 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches, BATCH_BYTES):
        ngrams, offsets = _extract_ngrams(chunk["text"])
        rows = chunk.drop_columns("text").take(
            np.arange(len(chunk)).repeat(np.diff(offsets))
        )
        rows = pa.table(rows.append_column("gram", ngrams))
        counts = rows.group_by(rows.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _build_markov_model(counts: DataFrame, max_grams: int) -> MarkovModel:
    # Window partitions stay small: a context has at most one row per symbol.
    context_window = Window.partitionBy(shiftright("gram", SYMBOL_BITS))
    frequent = stage(
        counts.groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("mass", F.sum(col("n") + 1).over(context_window))
        .where(col("n") >= MIN_COUNT)
        .withColumn("share", col("n") / col("mass"))
        # A shorter context has at least as much mass, so it is never in a lower tier.
        .select("gram", "share", floor(TIERS_PER_DOUBLING * log2("mass")).alias("tier"))
    )
    tiers = sorted(frequent.groupBy("tier").count().collect(), reverse=True)
    cumulative_sizes = np.cumsum([size for _, size in tiers])
    memory_tiers = [
        tier for (tier, _), size in zip(tiers, cumulative_sizes) if size <= max_grams
    ]
    is_in_memory = col("tier").isin(memory_tiers)
    collected = frequent.where(is_in_memory).toArrow().sort_by("gram")
    ngrams = collected["gram"].to_numpy()
    shares = collected["share"].to_numpy()
    contexts, context_indices = np.unique(ngrams >> SYMBOL_BITS, return_inverse=True)
    backoffs = 1 - np.bincount(context_indices, shares)
    stored = (
        stage(_aggregate_by_context(frequent.where(~is_in_memory)))
        if len(memory_tiers) < len(tiers)
        else None
    )
    return MarkovModel(
        ngrams, np.append(shares, 0.0), contexts, np.append(backoffs, 1.0), stored
    )


def _aggregate_by_context(ngrams: DataFrame) -> DataFrame:
    return ngrams.groupBy(shiftright("gram", SYMBOL_BITS).alias("context")).agg(
        (1 - F.sum("share")).alias("backoff"),
        map_from_entries(collect_list(struct("gram", "share"))).alias("shares"),
    )
