"""Company-level configuration (`Settings`) and per-run metadata (`RunContext`)."""

from __future__ import annotations

import getpass
import uuid
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime

# Default reporting dates and accounting period for the predefined queries.
BOOKS_DATE = date(2024, 6, 30)
BOOKS_PERIOD = "JUN-24"
SIGN_OFFS_FROM = date(2024, 2, 1)


@dataclass(frozen=True)
class Settings:
    """Company policy settings that are not stored in the setup tables.

    Attributes:
        non_operating_orgs: codes of orgs with no physical inventory; excluded from valuation and costing.
        batch_wip_account: natural account (fourth segment) for a batch's work in process.
        wip_accounts: all natural accounts classified as work in process in the ledger.
        archive_days: retention period for posted staging rows in the archive.
        parked_attempts: sentinel attempt count that marks a manually parked receipt for release.
        release_parked_since: cutoff date; receipts created before it stay parked.
    """

    non_operating_orgs: tuple[str, ...] = ("LEG", "ZZZ")
    batch_wip_account: str = "13921"
    wip_accounts: tuple[str, ...] = ("13921", "13922", "13927")
    archive_days: int = 7
    parked_attempts: int = 98
    release_parked_since: date = date(2014, 4, 27)


def _get_login_name() -> str:
    try:
        return getpass.getuser()
    except (KeyError, OSError):
        return "unknown"


@dataclass(frozen=True)
class RunContext:
    """The ID, business date, user and start time of a job run. Reuse `run_id` to restart an interrupted run."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:16])
    run_date: date = field(default_factory=date.today)
    user: str = field(default_factory=_get_login_name)
    started_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    @classmethod
    def of(cls, run_id: str | None = None, run_date: date | None = None) -> RunContext:
        """Create a context, defaulting to a new run ID and today's date."""
        return cls(
            **{
                name: value
                for name, value in (("run_id", run_id), ("run_date", run_date))
                if value
            }
        )

    def step(self, name: str) -> RunContext:
        """Derive the context for one step of a multi-step job whose runs are restarted together."""
        return replace(self, run_id=f"{self.run_id}-{name}")
