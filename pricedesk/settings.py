"""Run parameters and the business identifiers used by the source systems."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

# Price types that may appear on a competitor's page.
PRICE_TYPES = ("regular", "current", "card")


@dataclass(frozen=True)
class Competitor:
    """A competitor whose prices are included in the report.

    Attributes:
        code: Identifier in scrapes and links. Its lowercase form is the column name prefix.
        link_mark: Substring that identifies the competitor's URLs. If None, the competitor is
            the fallback for unmatched URLs.
        hand_kept_suffix: Suffix appended to its URLs in the manually maintained list.
    """

    code: str
    link_mark: str | None = None
    hand_kept_suffix: str = ""


COMPETITORS = (Competitor("A", "rival-a"), Competitor("B", None, "/"))


@dataclass(frozen=True)
class Facility:
    """A distribution centre and its identifiers in each source.

    Attributes:
        name: Name used in order lines, stock and costs.
        tracking_state: State code in the manually maintained promotion calendar.
        offers_state: State code in the shop's promotion calendar.
        app_id: Facility ID used in search metrics.
        app_region: Region whose app users the facility serves. If None, the facility is the
            fallback for unmatched regions.
    """

    name: str
    tracking_state: str
    offers_state: str
    app_id: int
    app_region: str | None = None


FACILITIES = (
    Facility("LIMA", "LIMA", "LIMA", 2),
    Facility("TRUJILLO", "TJL", "TRJ", 6, "La Libertad"),
)


@dataclass(frozen=True)
class Settings:
    """Per-run configuration. Jobs never read the system clock.

    Attributes:
        run_date: Logical date of the run. Closes open cost intervals and anchors the search window.
        input_start: First order date to read.
        input_end: Last order date to read, or None for no upper bound.
        report_start: First date to report. Earlier dates from ``input_start`` onwards are only a
            warm-up period for simulated prices and lookback windows.
        search_days: Length of the search window, which ends the day before ``run_date``.
        demand_cut: Cumulative share of estimated searches that defines the most searched products.
        exact_shares: Apply ``demand_cut`` to unrounded shares instead of summing shares rounded
            to four decimal places. With tens of thousands of searched products, most shares round
            to zero, so their sum never reaches the threshold and every product is selected.
        max_variants_per_window: If a product has more pack and spelling variants than this, each
            history is processed per day instead of in a single window. Does not affect results.
        facilities: Distribution centres in the market.
        home_facility: Name of the facility to report on. Lines with a null facility default to it.
        country: Country code used in order lines and promotions.
        app_country: Country name used in app events.
        company_id: Company identifier in the warehouse system.
        competitors: Competitors included as columns in the price matrix and the report.
        price_kinds: Subset of ``PRICE_TYPES`` to compare.
    """

    run_date: date = date(2022, 5, 1)
    input_start: date = date(2021, 11, 1)
    report_start: date = date(2022, 1, 1)
    search_days: int = 31
    demand_cut: Decimal = Decimal("0.8")
    exact_shares: bool = False
    max_variants_per_window: int = 2000
    facilities: tuple[Facility, ...] = FACILITIES
    home_facility: str = "LIMA"
    input_end: date | None = None
    country: str = "PE"
    app_country: str = "Peru"
    company_id: str = "STOREPE"
    competitors: tuple[Competitor, ...] = COMPETITORS
    price_kinds: tuple[str, ...] = PRICE_TYPES

    def __post_init__(self) -> None:
        if self.input_start > self.report_start:
            raise ValueError("input_start must not be later than report_start")
        if self.search_days < 1:
            raise ValueError("search_days must be at least 1")
        if not 0 <= self.demand_cut <= 1:
            raise ValueError("demand_cut must lie between 0 and 1")
        if [facility.name for facility in self.facilities].count(
            self.home_facility
        ) != 1:
            raise ValueError("home_facility must name exactly one of the facilities")
        if self.input_end is not None and self.input_end < self.input_start:
            raise ValueError("input_end must not be earlier than input_start")
        prefixes = {
            code.lower() for code in self.competitor_codes if code.isidentifier()
        }
        if not 0 < len(prefixes) == len(self.competitors):
            raise ValueError(
                "competitors need distinct codes that can begin a column name"
            )
        if len({competitor.link_mark for competitor in self.competitors}) < len(
            prefixes
        ):
            raise ValueError(
                "competitors need distinct link marks; only one may have none"
            )
        if any(
            competitor.hand_kept_suffix.strip("/") for competitor in self.competitors
        ):
            raise ValueError("competitors' hand-kept links may add only slashes")
        if (
            not 0
            < len(set(self.price_kinds) & set(PRICE_TYPES))
            == len(self.price_kinds)
        ):
            raise ValueError(f"price_kinds must be distinct and among {PRICE_TYPES}")

    @property
    def competitor_codes(self) -> list[str]:
        """Competitor codes in column order."""
        return [competitor.code for competitor in self.competitors]

    @property
    def input_days(self) -> tuple[date, date | None]:
        """Inclusive date range of the sales to read."""
        return self.input_start, self.input_end

    @property
    def home(self) -> Facility:
        """The facility to report on."""
        return next(
            facility
            for facility in self.facilities
            if facility.name == self.home_facility
        )

    @property
    def search_window(self) -> tuple[date, date]:
        """Inclusive date range of the app events used to measure search demand."""
        return self.run_date - timedelta(self.search_days), self.run_date - timedelta(1)


DEFAULT_SETTINGS = Settings()
