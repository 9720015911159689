"""Maintain newsletter audiences and suppression lists with Apache Spark."""

from listwright.config import Campaign, Rules, Run, Safeguards, Schedule
from listwright.plans.daily import RunReport, backfill, daily_refresh
from listwright.plans.store import Store
from listwright.session import build_session
from listwright.sources.warehouse import Warehouse

__all__ = [
    "Campaign",
    "Rules",
    "Run",
    "RunReport",
    "Safeguards",
    "Schedule",
    "Store",
    "Warehouse",
    "backfill",
    "build_session",
    "daily_refresh",
]
