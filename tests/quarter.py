"""Three synthetic monthly files with duplicate, late-arriving and corrected reports."""

from collections.abc import Callable
from datetime import date
from pathlib import Path

from landfall.sources.layouts import RAW_ARRIVALS, STAR_SOURCES
from landfall.sources.readers import Source, get_source
from tests.odd_rows import COUNTRIES, PORTS
from tests.support import defined_rows, deliver, month, report, write_sources

JANUARY, FEBRUARY, MARCH = map(month, (1, 2, 3))

FILES = {
    JANUARY: [
        *[report(1, JANUARY)] * 2,
        report(2, JANUARY, i94port="42"),
        report(3, JANUARY, depdate=20460),
        report(4, JANUARY, i94yr=None),
        report(5, JANUARY, arrdate=None),
        report(None, JANUARY),
    ],
    FEBRUARY: [
        report(1, JANUARY, depdate=20490),
        report(3, JANUARY),
        report(4, FEBRUARY),
        report(6, FEBRUARY),
        report(6, FEBRUARY, i94port="AAC"),
        report(2**40, JANUARY, i94port="AAB"),
    ],
    MARCH: [
        report(1, JANUARY, i94port="AAB"),
        report(2, MARCH),
        report(5, JANUARY, i94port=None),
        report(7, MARCH, arrdate=2936549),
    ],
}


class QuarterSources:
    """Provides a job's `sources`, with a landing directory that receives files incrementally."""

    def __init__(self, base_dir: Path):
        reports = [
            row | {"file_month": file_month}
            for file_month, rows in FILES.items()
            for row in rows
        ]
        self._complete = write_sources(
            base_dir / "complete",
            raw_arrivals=reports,
            port_codes=PORTS,
            country_codes=COUNTRIES,
        )
        self.landing = base_dir / "landing"
        self.landing.mkdir()
        self.sources = {
            layout.name: get_source(self._complete, layout) for layout in STAR_SOURCES
        }
        self.sources[RAW_ARRIVALS.name] = Source(str(self.landing), monthly_files=True)

    def deliver(self, *months: date) -> None:
        """Write the files for the given months to the landing directory."""
        for file_month in months:
            deliver(self.landing, file_month, FILES[file_month])

    def defined_rows(self, job: Callable) -> list[tuple]:
        """Return the job's expected rows after all three files have been processed."""
        return defined_rows(job, self._complete)
