"""DDL schemas for the extracts and the core warehouse tables."""

EXTRACT_SCHEMAS = {
    "sales_orders": """
        order_id bigint, ordered_at timestamp_ntz, contact_id bigint, currency_id bigint,
        amount double, rep_id bigint, state string, company_id bigint, recorded_at timestamp_ntz""",
    "order_feed": "feed_id bigint, changed_at timestamp_ntz, payload string",
    "contacts": "contact_id bigint, parent_id bigint, rep_id bigint",
    "customer_segments": """
        entry_id bigint, customer_id bigint, customer_name string, segment string,
        loaded_on date""",
    "segment_policy": "segment string, window_days int, recency_limit int, frequency_cut double",
    "reps": "rep_id bigint, rep_name string",
    "employees": "employee_id bigint, rep_id bigint",
    "staff_contracts": "employee_id bigint, state string, company_id bigint",
    "currencies": "currency_id bigint, code string",
    "fx_rates": """
        rate_id bigint, currency_id bigint, rate_date date, rate double, company_id bigint""",
    # A simple orders dataset, without currencies, account hierarchy or reps.
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz""",
    "customer": "c_custkey bigint, c_nationkey int, c_mktsegment string",
}

# Maps each entity that orders reference by an ``ENTITY_id`` foreign key to its dimension table.
ENTITY_TABLES = {"contact": "contacts", "rep": "reps", "currency": "currencies"}

SNAPSHOTS_SCHEMA = """
    snapshot_date date, customer_id bigint, customer_name string, rep_name string,
    is_active_rep boolean, segment string, window_days bigint, active boolean,
    recency_days bigint, frequency bigint, monetary double,
    r_score bigint, f_score bigint, m_score bigint, tier string"""

THRESHOLDS_SCHEMA = """
    snapshot_date date, rep_name string, segment string, threshold double,
    n_active bigint, n_at_or_above bigint"""

ORDER_FACTS_SCHEMA = """
    order_id bigint, customer_id bigint, ordered_at timestamp_ntz, amount double, segment string"""

SEGMENTS_SCHEMA = """
    customer_id bigint, customer_name string, segment string, n_entries bigint,
    has_policy boolean"""
