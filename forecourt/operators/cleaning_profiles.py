"""Named cleaning profiles. Each report has its own validation rules for listings."""

from dataclasses import dataclass, replace

from forecourt.sources.tables import ENGINE_FIELDS, MODEL_KEYS, REPORT_FIELDS


@dataclass(frozen=True)
class CleaningProfile:
    """Parsing and validation settings for raw listings. The defaults define a *valid* listing.

    Attributes:
        required: columns that must have a value, in validation order.
        missing: which values count as missing in required columns; a key of ``MISSING_TEXT``.
        trimmed: name columns to strip of leading and trailing whitespace.
        positive_engine: whether horsepower and displacement must be positive numbers.
        horsepower_style, displacement_style, price_style: keys of ``NUMBER_STYLES``.
        price_floor, price_cap: exclusive price bounds; ``None`` disables the cap.
        year_style: a key of ``INTEGER_STYLES``, or ``None`` to skip year validation.
        first_year, last_year: inclusive range of accepted model years.
        drop_length_makes: whether to reject rows whose make is a length, such as ``35.1 in``.
        city_rule: a key of ``CITY_RULES``, or ``None`` to accept any city.
        days_style, unknown_days: how to parse days on market, and the default if parsing fails.
        arity: how many fields a CSV record must have; see ``has_arity``.
    """

    required: tuple[str, ...] = MODEL_KEYS
    missing: str = "empty"
    trimmed: tuple[str, ...] = ()
    positive_engine: bool = True
    horsepower_style: str = "plain"
    displacement_style: str = "plain"
    price_style: str = "money"
    price_floor: float = 0
    price_cap: float | None = 1_000_000
    year_style: str | None = "truncate"
    first_year: int = 1900
    last_year: int = 2025
    drop_length_makes: bool = True
    city_rule: str | None = None
    days_style: str = "truncate"
    unknown_days: int | None = None
    arity: str = "any"

    @property
    def checked_columns(self) -> list[str]:
        """The raw columns referenced by the validation rules."""
        checked = {
            *self.required,
            "price",
            *(ENGINE_FIELDS if self.positive_engine else ()),
        }
        optional_rules = {
            "year": self.year_style,
            "make_name": self.drop_length_makes,
            "city": self.city_rule,
        }
        checked.update(name for name, rule in optional_rules.items() if rule)
        report_columns = [name for name in REPORT_FIELDS if name in checked]
        return report_columns + sorted(checked.difference(report_columns))


VALID = CleaningProfile()
VALID_WITH_CITY = replace(VALID, required=(*MODEL_KEYS, "city"))
VALID_BANDS = replace(VALID_WITH_CITY, unknown_days=0)

# Model statistics.
STATS_ANY_ENGINE = replace(
    VALID, required=(*MODEL_KEYS, *ENGINE_FIELDS), positive_engine=False
)
STATS_UNCAPPED_UNTRIMMED = CleaningProfile(
    positive_engine=False,
    price_style="currency",
    price_cap=None,
    year_style="strict",
    drop_length_makes=False,
)
STATS_UNCAPPED = replace(STATS_UNCAPPED_UNTRIMMED, missing="blank", trimmed=MODEL_KEYS)
STATS_NULL_TOKENS = replace(
    STATS_ANY_ENGINE,
    missing="token",
    price_style="currency",
    drop_length_makes=False,
    arity="at_most",
)

# Price bands.
BANDS_VALIDATED = replace(
    VALID, year_style="strict", city_rule="strict", days_style="strict", unknown_days=-1
)
BANDS_LENIENT = CleaningProfile(
    required=(),
    trimmed=("city",),
    positive_engine=False,
    price_style="digits",
    price_cap=None,
    drop_length_makes=False,
    city_rule="lenient",
    unknown_days=0,
    arity="enough",
)
BANDS_NULL_TOKENS = replace(
    STATS_NULL_TOKENS,
    required=(*MODEL_KEYS, *ENGINE_FIELDS, "city", "description"),
    trimmed=("city",),
    year_style="unsigned",
    city_rule="strict",
    days_style="unsigned",
    unknown_days=0,
)

# Similar engines.
ENGINES_VALIDATED = replace(VALID, year_style="strict")
ENGINES_PRICED = CleaningProfile(
    required=("model_name",),
    missing="blank",
    trimmed=("model_name",),
    price_style="currency",
    price_cap=None,
    year_style=None,
    drop_length_makes=False,
)
ENGINES_PLAIN_PRICE = replace(ENGINES_PRICED, price_style="plain", arity="enough")
ENGINES_WITH_UNITS = CleaningProfile(
    required=("model_name",),
    missing="blank",
    trimmed=MODEL_KEYS,
    horsepower_style="money",
    displacement_style="digits",
)

PROFILES = {
    "stats_validated": VALID,
    "stats_any_engine": STATS_ANY_ENGINE,
    "stats_uncapped": STATS_UNCAPPED,
    "stats_uncapped_untrimmed": STATS_UNCAPPED_UNTRIMMED,
    "stats_null_tokens": STATS_NULL_TOKENS,
    "stats_bare_null_tokens": replace(
        STATS_NULL_TOKENS, missing="bare_token", arity="any"
    ),
    "bands_validated": BANDS_VALIDATED,
    "bands_any_engine": replace(
        BANDS_VALIDATED, required=(*MODEL_KEYS, *ENGINE_FIELDS), positive_engine=False
    ),
    "bands_lenient": BANDS_LENIENT,
    "bands_lenient_exact_fields": replace(BANDS_LENIENT, arity="exact"),
    "bands_null_tokens": BANDS_NULL_TOKENS,
    "bands_any_car": replace(BANDS_NULL_TOKENS, required=()),
    "engines_validated": ENGINES_VALIDATED,
    "engines_any_value": STATS_ANY_ENGINE,
    "engines_priced": ENGINES_PRICED,
    "engines_no_surplus_fields": replace(ENGINES_PRICED, arity="at_most"),
    "engines_plain_price": ENGINES_PLAIN_PRICE,
    "engines_with_units": ENGINES_WITH_UNITS,
}
