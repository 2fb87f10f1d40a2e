"""The three main reports, their named variants, and the job that writes them."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from forecourt.functions import layouts
from forecourt.functions.words import Tokenizer, alpha_words, ascii_words, content_words
from forecourt.operators import band_words, model_groups
from forecourt.operators import cleaning_profiles as profiles
from forecourt.operators.cleaning import clean, get_source_columns
from forecourt.operators.cleaning_profiles import CleaningProfile
from forecourt.operators.price_stats import STATS_COLUMNS, price_stats
from forecourt.operators.screening import KEPT, validate_source
from forecourt.operators.tolerance import TOLERANCE, ToleranceSpec, either_pairs
from forecourt.session import run_concurrently
from forecourt.sources.listings import Source, read_listings
from forecourt.sources.replacement import OutputTransaction
from forecourt.sources.sinks import (
    read_back_parquet,
    prevent_input_overwrite,
    write_lines,
    write_sorted,
    write_table,
)
from forecourt.sources.storage import join_path
from forecourt.sources.tables import MODEL_KEYS, get_table_location
from forecourt.sources.workspace import (
    checkpoint,
    new_scratch_folder,
    short_lived_scratch,
)

log = logging.getLogger(__name__)

# Callback that materializes a named intermediate result and returns the stored DataFrame.
Store = Callable[[DataFrame, str], DataFrame]


class TooManyRejectedError(ValueError):
    """Raised when the fraction of rejected input rows exceeds the job's threshold."""


class Report(ABC):
    """Base class for reports that clean listings and aggregate the valid rows."""

    profile: CleaningProfile
    columns: ClassVar[Sequence[str]]
    keys: ClassVar[Sequence[str]]
    order: ClassVar[Sequence[str]]
    nothing_found: ClassVar[str] = "the report is empty"

    @abstractmethod
    def build(
        self, listings: DataFrame, scope: Sequence[str], store: Store
    ) -> DataFrame:
        """Build the report from cleaned listings, separately for each value of the scope columns."""

    @abstractmethod
    def line(self) -> Column:
        """Return an expression that formats a report row as a line of text."""

    @property
    def raw_columns(self) -> list[str]:
        """The required input columns."""
        return get_source_columns(self.profile, self.columns)

    def __call__(self, raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Clean raw listings and build the report without writing it."""
        listings = clean(raw, [*scope, *self.columns], self.profile)
        return self.build(listings, scope, lambda df, _name: checkpoint(df))


@dataclass(frozen=True)
class ModelStats(Report):
    """Listing count, price range, mean price and model years per make and model."""

    profile: CleaningProfile = profiles.VALID

    columns = STATS_COLUMNS
    keys = order = MODEL_KEYS

    def build(
        self, listings: DataFrame, scope: Sequence[str], store: Store
    ) -> DataFrame:
        return price_stats(listings, [*scope, *MODEL_KEYS])

    def line(self) -> Column:
        return layouts.format_model_stats_line()


@dataclass(frozen=True)
class PriceBands(Report):
    """Listing count, mean days on market and top words per city, model year and price band.

    Attributes:
        word_count: number of top words per group.
        alphabetical: sort the top words alphabetically instead of by frequency.
        keep_wordless: keep groups whose descriptions contain no words.
    """

    profile: CleaningProfile = profiles.BANDS_VALIDATED
    tokenizer: Tokenizer = ascii_words
    word_count: int = 3
    alphabetical: bool = False
    keep_wordless: bool = False

    columns = band_words.BAND_COLUMNS
    keys = order = band_words.BAND_KEYS
    nothing_found = "no description has a word"

    def build(
        self, listings: DataFrame, scope: Sequence[str], store: Store
    ) -> DataFrame:
        keys = [*scope, *band_words.BAND_KEYS]
        counts = band_words.count_words_and_listings(listings, keys, self.tokenizer)
        groups = band_words.summarise_counts(
            counts, keys, self.word_count, self.alphabetical
        )
        return groups if self.keep_wordless else groups.where(size("top_words") > 0)

    def line(self) -> Column:
        return layouts.format_price_band_line()


@dataclass(frozen=True)
class SimilarEngines(Report):
    """Groups of models with similar engines, with their mean price and most powerful member.

    Attributes:
        grouping: a grouping function from ``model_groups``.
        rounded_profiles: round each model's means to two decimal places before comparing them.
    """

    profile: CleaningProfile = profiles.ENGINES_PRICED
    grouping: Callable[..., DataFrame] = model_groups.component_groups
    rounded_profiles: bool = True
    tolerance: float = TOLERANCE

    columns = model_groups.PROFILE_COLUMNS
    keys = ("group_model",)
    order = ("group_model", "members")
    nothing_found = "no two models have similar engines"

    def build(
        self, listings: DataFrame, scope: Sequence[str], store: Store
    ) -> DataFrame:
        models = model_groups.profile_models(listings, self.rounded_profiles, scope)
        spec = ToleranceSpec(tolerance=self.tolerance, scope=tuple(scope))
        return self._group(store(models, "profiles"), spec, store)

    def line(self) -> Column:
        return layouts.format_model_group_line()

    def _group(self, models: DataFrame, spec: ToleranceSpec, store: Store) -> DataFrame:
        return self.grouping(models, spec)


class StagedComponents(SimilarEngines):
    """Connected components built from a materialized, bidirectional edge list.

    The edges explain why two models are in the same group, but their count is quadratic in the
    number of models. ``SimilarEngines`` finds the same groups without enumerating every edge.
    """

    def _group(self, models: DataFrame, spec: ToleranceSpec, store: Store) -> DataFrame:
        engines = models.select(
            *spec.scope, "model_name", *spec.features, spec.clique().alias("clique")
        )
        edges = either_pairs(engines, "model_name", spec).select(
            *spec.scope,
            col("base.model_name").alias("src"),
            col("other.model_name").alias("dst"),
            col("base.clique").alias("src_clique"),
            col("other.clique").alias("dst_clique"),
        )
        clique_edges = store(edges, "links").select(
            *spec.scope, col("src_clique").alias("src"), col("dst_clique").alias("dst")
        )
        return model_groups.component_groups(models, spec, links=clique_edges)


MODEL_STATS = ModelStats()
MODEL_STATS_UNCAPPED = ModelStats(profiles.STATS_UNCAPPED)
MODEL_STATS_NULL_TOKENS = ModelStats(profiles.STATS_NULL_TOKENS)

ALL_WORD_BANDS = PriceBands(alphabetical=True)
CONTENT_WORD_BANDS = PriceBands(profiles.BANDS_LENIENT, content_words)
ALPHA_WORD_BANDS = PriceBands(
    profiles.BANDS_NULL_TOKENS, alpha_words, keep_wordless=True
)

FORWARD_GROUPS = SimilarEngines(
    profiles.STATS_ANY_ENGINE, model_groups.forward_groups, rounded_profiles=False
)
CLOSED_GROUPS = SimilarEngines(
    profiles.ENGINES_VALIDATED, model_groups.closed_groups, rounded_profiles=False
)
NEIGHBOURS_BY_LISTING = SimilarEngines(
    profiles.ENGINES_PLAIN_PRICE,
    partial(model_groups.neighbour_groups, by_listing=True),
    rounded_profiles=False,
)
NEIGHBOURS_BY_MODEL = SimilarEngines(grouping=model_groups.neighbour_groups)
COMPONENTS = SimilarEngines()
STAGED_COMPONENTS = StagedComponents()

REPORTS: dict[str, Report] = {
    "model_stats": MODEL_STATS,
    "model_stats_uncapped": MODEL_STATS_UNCAPPED,
    "model_stats_null_tokens": MODEL_STATS_NULL_TOKENS,
    "price_band_report": ALL_WORD_BANDS,
    "price_band_content_words": CONTENT_WORD_BANDS,
    "price_band_alpha_words": ALPHA_WORD_BANDS,
    "similar_groups_forward": FORWARD_GROUPS,
    "similar_groups_closed": CLOSED_GROUPS,
    "similar_neighbours_by_listing": NEIGHBOURS_BY_LISTING,
    "similar_neighbours_by_model": NEIGHBOURS_BY_MODEL,
    "similar_components": STAGED_COMPONENTS,
    "similar_components_without_links": COMPONENTS,
}


@prevent_input_overwrite()
@short_lived_scratch()
def write_report(
    spark: SparkSession,
    report: Report,
    source: Source,
    output: str,
    as_text: bool = False,
    keep_rejected: bool = False,
    max_rejected: float | None = None,
) -> DataFrame:
    """Write a report under ``output`` and return the stored result.

    The ``report`` directory holds the sorted rows. Optionally, ``text`` holds the same rows as
    text lines, and ``rejected`` holds the rejected listings and CSV lines, each with its first
    failed rule. Intermediate tables are written alongside them. The previous run's outputs are
    replaced in one transaction once all writes complete. Any previous ``text`` or ``rejected``
    output that is not requested again is retired along with its report.

    Missing input columns raise an error up front; an empty report logs a warning with the cause.
    Setting ``max_rejected`` implies ``keep_rejected`` and fails the run if the rejected fraction
    of the input exceeds it, so that a corrupt dump does not overwrite a good report.
    """

    def get_staging_path(name: str) -> str:
        return txn.draft(join_path(output, name))

    def write_rows(listings: DataFrame) -> DataFrame:
        rows = report.build(
            listings, (), lambda df, name: write_table(df, get_staging_path(name))
        )
        rows = write_sorted(rows, get_staging_path("report"), report.order)
        if as_text:
            write_lines(rows, get_staging_path("text"), report.line(), report.order)
        if rows.isEmpty():
            cause = (
                "no row survives validation"
                if listings.isEmpty()
                else report.nothing_found
            )
            log.warning("Nothing to report in %s: %s", output, cause)
        return rows

    def write_rejected() -> None:
        counts = validated.write_rejected(get_staging_path("rejected"))
        log.info("Rows for %s: %s", output, counts)
        total = sum(counts.values())
        if (
            max_rejected is not None
            and total - counts.get(KEPT, 0) > max_rejected * total
        ):
            raise TooManyRejectedError(
                f"over {max_rejected:.1%} are rejected: {counts}"
            )

    with OutputTransaction(spark) as txn:
        if not as_text:
            txn.retire(join_path(output, "text"))
        if not keep_rejected and max_rejected is None:
            txn.retire(join_path(output, "rejected"))
            raw = read_listings(spark, source, report.raw_columns, report.profile.arity)
            rows = write_rows(clean(raw, report.columns, report.profile))
        else:
            validated = validate_source(spark, source, report.profile, report.columns)
            steps = write_rejected, partial(write_rows, validated.kept)
            # If a rejection threshold is set, check it before writing anything else.
            *_, rows = (
                run_concurrently(spark, *steps)
                if max_rejected is None
                else [step() for step in steps]
            )
    return read_back_parquet(rows, join_path(output, "report"))


def run_listings_report(
    spark: SparkSession, data_dir: str, report: Report, **options: bool
) -> DataFrame:
    """Run ``write_report`` on the listings in ``data_dir``, writing to a scratch directory."""
    source = get_table_location(data_dir, "listings")
    return write_report(spark, report, source, new_scratch_folder(spark), **options)
