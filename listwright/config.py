"""Run configuration: run time, business rules and campaign settings."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields, replace
from zoneinfo import ZoneInfo


def to_naive_utc(timestamp: dt.datetime) -> dt.datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(dt.UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


@dataclass(frozen=True)
class Rules:
    """Source system codes and business rules that determine mailing eligibility."""

    # Codes as stored in the CRM.
    yes: str = "Y"
    email_contact: str = "03"
    person_types: tuple[str, ...] = ("N", "M")
    completed_state: str = "CO"
    active_status: str = "ACTIVO"
    excluded_type: str = "EXCLUDED"

    # Case-sensitive LIKE patterns for the two products and for reserved tax ids.
    primary_product: str = "%STANDARD%"
    secondary_product: str = "%PROMO%"
    reserved_tax_id: str = "%RESERVED%"

    # Placeholder entered manually when a customer has no email address.
    placeholder_address: str = "sin.correo@relleno.example"

    # Worksheet name and column header for do-not-contact requests.
    request_sheet: str = "Correos"
    request_heading: str = "Correo"

    # A member has opted out when this preference flag is false and this date is set.
    opt_out_flag: str = "nl_member"
    opt_out_date: str = "member_changed_date"

    # Hard bounces before this timestamp are ignored. None disables the cutoff.
    bounce_since: dt.datetime | None = None
    # Contracts activated within this many days before the run date count as new subscribers.
    lookback_days: int = 1
    # Starters have a secondary product line valid from this date. None means the day before the run.
    starter_date: dt.date | None = None
    # Mail to an address should be paused after soft bounces on this many days within the window.
    soft_bounce_days: int = 3
    soft_bounce_window: int = 14

    def __post_init__(self) -> None:
        if self.lookback_days < 1:
            raise ValueError("lookback_days must be at least 1")


@dataclass(frozen=True)
class Safeguards:
    """Stricter rules, all disabled by default. Enable all of them before sending real mail.

    apply_unsubscribes: set ``opted_out`` from the unsubscribe list instead of only storing it.
    suppress_editorial: apply ``hard_bounce`` and ``opted_out`` to the editorial export.
    enroll_secondary: create preference rows for subscribers with only the secondary product.
    normalize_exclusions: ignore case and surrounding spaces when matching addresses to lists.
    ignore_null_exclusions: ignore nulls in exclusion lists. Otherwise SQL NOT IN semantics
        apply, and a single null produces an empty cohort.
    """

    apply_unsubscribes: bool = False
    suppress_editorial: bool = False
    enroll_secondary: bool = False
    normalize_exclusions: bool = False
    ignore_null_exclusions: bool = False

    @classmethod
    def strict(cls) -> Safeguards:
        """Return an instance with every safeguard enabled."""
        return cls(**{field.name: True for field in fields(cls)})


@dataclass(frozen=True)
class Campaign:
    """Campaign service settings that are not part of the newsletter catalogue."""

    # Banner image and link for subscribers and for registered non-subscribers.
    subscriber_image: str = "https://img.example/subscriber.png"
    subscriber_link: str = "#"
    registered_image: str = "https://img.example/registered.png"
    registered_link: str = "https://subscribe.example/"

    # The editorial mailing sent to all subscribers, and the string hashed into its batch token.
    editorial_app_id: str = "app_editorial"
    editorial_segment_id: str = "seg_editorial"
    editorial_name: str = "Newsletter Editorial"
    editorial_token_word: str = "base"

    # Warning prefix added to segment names in test mode.
    test_prefix: str = "NO USAR - "


@dataclass(frozen=True)
class Schedule:
    """Job names and scheduling metadata for the run ledger."""

    job: str = "audience_refresh"
    upstream_job: str = "crm_load"

    # Time zone that defines day boundaries, and the local hour recorded for the next run.
    zone: str = "America/Santiago"
    next_run_hour: int = 3

    # Language and frequency recorded when a job is first added to the ledger.
    language: str = "Python"
    frequency: str = "Diaria"


@dataclass(frozen=True)
class Run:
    """Settings for one run. Dates, tokens and names derive from ``at``, so it is reproducible."""

    at: dt.datetime
    test: bool = False
    rules: Rules = Rules()
    safeguards: Safeguards = Safeguards()
    campaign: Campaign = Campaign()
    schedule: Schedule = Schedule()

    def __post_init__(self) -> None:
        object.__setattr__(self, "at", to_naive_utc(self.at).replace(microsecond=0))

    @property
    def local_time(self) -> dt.datetime:
        """The run time in the schedule's time zone."""
        return self.at.replace(tzinfo=dt.UTC).astimezone(ZoneInfo(self.schedule.zone))

    @property
    def date(self) -> dt.date:
        """The local date of the run."""
        return self.local_time.date()

    def day(self, offset: int) -> dt.date:
        """Return the run date plus ``offset`` days."""
        return self.date + dt.timedelta(days=offset)

    def on(self, date: dt.date) -> Run:
        """Return a copy of this run for another date, at the same local time of day."""
        return replace(self, at=dt.datetime.combine(date, self.local_time.timetz()))
