"""Backfilling gaps in a stored bar table from an exchange's paginated responses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from candlewick.operators.cleaning import clean
from candlewick.operators.profiling import find_gaps, filter_bars_in_gaps
from candlewick.operators.series import Series
from candlewick.session import pin
from candlewick.sources.backfill import plan_gap_pages
from candlewick.sources.exchange import Exchange, pull_pages
from candlewick.sources.pages import candle_feed
from candlewick.storage.bar_store import BarStore


@dataclass(frozen=True)
class GapRepair:
    """Backfills gaps in `store` for symbols that have a `timeframe` and `step_ms` in `steps`.

    The repair is idempotent. It never modifies stored bars or extends a series at either end.
    """

    store: BarStore
    steps: DataFrame

    def gaps(self) -> DataFrame:
        """Return the table's current gaps."""
        bars = self.store.read().select("symbol", "ts", "close")
        return pin(find_gaps(Series.of(bars), self.steps))

    def requests(self, gaps: DataFrame) -> DataFrame:
        """Return the page requests that cover `gaps`."""
        return plan_gap_pages(gaps, self.steps)

    def from_pages(self, pages: DataFrame, gaps: DataFrame) -> None:
        """Insert the clean bars from the fetched `pages` that fall within `gaps`."""
        self.store.fill(filter_bars_in_gaps(clean(candle_feed(pages)), gaps))

    def from_exchange(self, exchange: Exchange, page_dir: str) -> None:
        """Fetch the pages covering the current gaps into `page_dir` and backfill from them."""
        gaps = self.gaps()
        self.from_pages(pull_pages(self.requests(gaps), exchange, page_dir), gaps)
