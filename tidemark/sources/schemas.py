"""Schema definitions for the raw tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field


class InputError(ValueError):
    """Raised when an input is missing or fails validation."""


@dataclass(frozen=True)
class Table:
    """The definition of a raw table.

    ``spread_by`` lists evenly distributed columns to repartition by, and is set for tables whose
    rows are expensive to parse or explode. ``header_aliases`` maps the headers in the upstream
    feed's CSV exports to the column names in ``schema``.
    """

    name: str
    schema: str
    spread_by: tuple[str, ...] = ()
    header_aliases: Mapping[str, str] = field(default_factory=dict, compare=False)


SCHEMES = Table(
    "schemes",
    "scheme_code bigint, scheme_name string, isin_growth string, isin_div_reinvestment string",
    header_aliases={
        "schemeCode": "scheme_code",
        "schemeName": "scheme_name",
        "isinGrowth": "isin_growth",
        "isinDivReinvestment": "isin_div_reinvestment",
    },
)
SCHEME_PAGES = Table(
    "scheme_pages", "page_id bigint, fetched_at timestamp, body string"
)
BROKER_FUNDS = Table(
    "broker_funds",
    "tradingsymbol string, amc string, fund_name string, dividend_type string, "
    "scheme_type string, plan_type string, last_price_date string",
    header_aliases={"name": "fund_name", "plan": "plan_type"},
)
NAV_QUOTES = Table(
    "nav_quotes",
    "scheme_code bigint, nav_date string, nav string, fetched_at timestamp",
    spread_by=("scheme_code", "nav_date"),
)
NAV_PAYLOADS = Table(
    "nav_payloads",
    "fetch_id bigint, requested_code bigint, url string, fetched_at timestamp, "
    "http_status int, body string",
    spread_by=("fetch_id",),
)
INSTRUMENTS = Table(
    "instruments",
    "instrument_token bigint, tradingsymbol string, exchange_code string, "
    "segment_code string, instrument_name string",
    header_aliases={
        "exchange": "exchange_code",
        "segment": "segment_code",
        "name": "instrument_name",
    },
)
CANDLES = Table(
    "candles",
    "instrument_token bigint, candle_ts timestamp, close_price double, fetched_at timestamp",
    spread_by=("instrument_token", "candle_ts"),
)
PRICE_CHUNKS = Table(
    "price_chunks",
    "instrument_token bigint, from_date date, to_date date, fetched_at timestamp, body string",
    spread_by=("instrument_token", "from_date", "fetched_at"),
)
PRICE_PAYLOADS = Table(
    "price_payloads",
    "fetch_id bigint, instrument_token bigint, from_date date, to_date date, "
    "fetched_at timestamp, http_status int, body string",
    spread_by=("fetch_id",),
)

BENCHMARKS = ("bank", "debt", "equity", "gold")
WIDE_QUOTES = Table(
    "wide_quotes",
    "quote_date date, "
    + ", ".join(
        f"close_{t} double, open_{t} double, volume_{t} bigint" for t in BENCHMARKS
    ),
)
INFLATION = Table(
    "inflation",
    "series_id bigint, obs_date string, cpi_yoy double, released_at timestamp",
)
FOOD_INFLATION = Table(
    "food_inflation",
    "series_id bigint, obs_date date, food_yoy double, released_at timestamp",
)
MARKET_RATES = Table(
    "market_rates",
    "rate_name string, obs_date date, rate double, released_at timestamp",
)


def require_columns(
    actual: Iterable[str], expected: Iterable[str], source: str
) -> None:
    """Raise ``InputError`` if the source is missing any expected column."""
    missing = sorted(set(expected) - set(actual))
    if missing:
        raise InputError(f"{source} lacks the columns {', '.join(missing)}")
