"""Publish audiences to the campaign service: export, import, then update segment definitions.

The order matters. Segment definitions are updated last, so they never reference a partially
imported batch. Every write is labelled with the run time, so a live rerun skips completed steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.config import Run
from listwright.operators import audiences, endpoints
from listwright.operators.joins import broadcast_if_small, union_all, upsert
from listwright.plans.store import Store
from listwright.sources.versions import VersionedFolder

MEMBER_COLUMNS = (
    "app_id",
    "address",
    "segment_id",
    "segment_name",
    "include_id",
    "address_md5",
    "attribute",
    "banner_img",
    "banner_url",
)


def publish(
    store: Store, subscribers: DataFrame, catalogue: DataFrame, run: Run
) -> None:
    """Publish audiences from the stored preferences and the editorial list of ``subscribers``."""
    write_exports(store, subscribers, catalogue, run)
    import_exports(store, catalogue, run)
    repoint_segments(store, catalogue, run)


def write_exports(
    store: Store, subscribers: DataFrame, catalogue: DataFrame, run: Run
) -> None:
    """Write the export files for every newsletter and the editorial mailing."""
    export_newsletters(store, subscribers, catalogue, run)
    export_editorial(store, subscribers, run)


def export_newsletters(
    store: Store, subscribers: DataFrame, catalogue: DataFrame, run: Run
) -> None:
    """Write one CSV directory per newsletter."""
    if _is_pending(store.newsletter_exports, run):
        export_df = audiences.build_newsletter_export(
            store.preferences.read(), subscribers, catalogue, run
        )
        names = audiences.newsletter_names(catalogue)
        store.newsletter_exports.write(export_df, names, _batch_label(run))


def export_editorial(store: Store, subscribers: DataFrame, run: Run) -> None:
    """Write the CSV directory for the editorial mailing."""
    if _is_pending(store.editorial_export, run):
        audience = audiences.build_editorial_audience(
            subscribers, store.preferences.read(), run
        )
        store.editorial_export.write(
            audiences.editorial_export(audience, run), _batch_label(run)
        )


def import_exports(store: Store, catalogue: DataFrame, run: Run) -> None:
    """Upsert the exports into the endpoint table. Test mode uses the live table as its baseline."""
    if not _is_pending(store.endpoints, run):
        return
    app_lookup = broadcast_if_small(
        catalogue.select(F.col("name").alias("newsletter"), "app_id")
    )
    newsletters = store.newsletter_exports.read().join(app_lookup, "newsletter")
    editorial_app_id = F.lit(run.campaign.editorial_app_id)
    editorial = store.editorial_export.read().withColumn("app_id", editorial_app_id)
    imported = union_all([newsletters, editorial]).drop("newsletter", "channel_type")

    def upsert_imported(existing: DataFrame) -> DataFrame:
        baseline = (
            store.in_mode(test=False).endpoints.read() if store.test else existing
        )
        return endpoints.upsert_endpoints(baseline, imported, run)

    store.endpoints.update(upsert_imported, _batch_label(run))


def repoint_segments(store: Store, catalogue: DataFrame, run: Run) -> None:
    """Upsert this run's segment definitions, leaving other segments unchanged."""
    if _is_pending(store.definitions, run):
        updates = endpoints.segment_definitions(catalogue, run)
        store.definitions.update(
            lambda existing: upsert(existing, updates, endpoints.DEFINITION_KEY),
            _batch_label(run),
        )


def published_members(store: Store) -> DataFrame:
    """Return the members of the stored segments with their imported attributes."""
    endpoints_df = store.endpoints.read()
    definitions = store.definitions.read()
    missing_cols = set(MEMBER_COLUMNS).difference(
        endpoints_df.columns, definitions.columns
    )
    endpoints_df = endpoints_df.withColumns(
        {c: F.lit(None).cast("string") for c in missing_cols}
    )
    return endpoints.get_segment_members(
        endpoints_df, definitions, *MEMBER_COLUMNS, by_address=True
    )


def _batch_label(run: Run) -> str:
    return run.at.strftime("%Y%m%dT%H%M%S")


def _is_pending(target: VersionedFolder, run: Run) -> bool:
    return run.test or not target.is_at(_batch_label(run))
