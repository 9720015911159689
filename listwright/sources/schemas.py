"""Declared schemas of the input tables. Timestamps are timezone-naive and stored in UTC."""

CONTACTS = (
    "partner_id bigint, partner_tax_id string, email string, "
    "is_active string, is_default string, contact_type string"
)
PARTNERS = "id bigint, tax_id string, person_type string"
HEADERS = (
    "id bigint, document_no string, contractor_id bigint, doc_state string, status string, "
    "subscription_type string, activated_at timestamp_ntz"
)
LINES = (
    "header_id bigint, document_no string, partner_id bigint, partner_tax_id string, "
    "product string, valid_from date, valid_to date"
)
RELATIONS = "holder_tax_id string, related_tax_id string, is_beneficiary string"
ADDRESS_LISTS = "list_name string, email string"
MAIL_EVENTS = (
    "event_id bigint, event_type string, destination string, app_id string, "
    "event_timestamp timestamp_ntz, arrived_at timestamp_ntz"
)
REQUEST_CELLS = "workbook string, sheet_name string, row_no bigint, email string"
ENDPOINTS = (
    "app_id string, address string, include_id string, imported_at timestamp_ntz"
)
NEWSLETTERS = "name string, flag_column string, app_id string, segment_id string, attribute string"
RUN_LEDGER = (
    "job string, lang string, last_run_at timestamp_ntz, elapsed string, frequency string, "
    "next_run_at timestamp_ntz, upstream_job string"
)

# Required columns of the preference table. Each newsletter adds one more column.
PREFERENCES = (
    "email string, nl_primary boolean, nl_secondary boolean, nl_member boolean, "
    "hard_bounce boolean, opted_out boolean"
)
NEW_PREFERENCES = f"{PREFERENCES}, member_changed_date date, signup_date date"

TABLES = {
    "contacts": CONTACTS,
    "partners": PARTNERS,
    "subscription_headers": HEADERS,
    "subscription_lines": LINES,
    "partner_relations": RELATIONS,
    "address_lists": ADDRESS_LISTS,
    "mail_events": MAIL_EVENTS,
    "dnc_sheet": REQUEST_CELLS,
    "segments": PREFERENCES,
    "endpoints": ENDPOINTS,
    "newsletters": NEWSLETTERS,
    "run_ledger": RUN_LEDGER,
    "typed_contacts": CONTACTS,
    "typed_relations": RELATIONS,
}

# Tables whose undeclared columns are preserved on read.
OPEN_TABLES = frozenset({"segments"})
