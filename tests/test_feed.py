import json
import random
from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    rows_of,
    fetch_sql_rows,
    write_extracts,
)
from tests.worked_example import AS_OF
from tierwise import Extracts, Rules, ScoringPlan
from tierwise.operators.feed import decode_messages
from tierwise.plans.feed import CurrentOrdersTable, ingest_feed, rescore_after_feed
from tierwise.plans.scoring_run import ScoringRun
from tierwise.sources.schemas import EXTRACT_SCHEMAS
from tierwise.streaming.feed import FeedUpsertStream
from tierwise.streaming.replay import replay_extract

VALID_PAYLOAD = '{"id": 1, "date_order": "2024-05-31 14:05:00"}'


def payload_with_fields(fields_json: str) -> str:
    return f"{VALID_PAYLOAD[:-1]}, {fields_json}}}"


# Synthetic, valid JSON edge cases, mapped to the expected (reason, state, rep_id, rep_name, amount).
TWICE = '{"a": 1, "a": 2}'
DEEP = "[" * 20_000 + "]" * 20_000
LONG = "9" * 1_200
PARSER_EDGE_CASES = {
    payload_with_fields(f'"state": {TWICE}, "user_id": "[7]"'): (
        None,
        None,
        None,
        None,
        0.0,
    ),
    payload_with_fields(f'"user_id": [7, "\\"$x", {TWICE}], "state": "[a"'): (
        None,
        "[a",
        7,
        '"$x',
        0.0,
    ),
    payload_with_fields(f'"note": {LONG}, "amount_untaxed": 0.1'): (
        None,
        None,
        None,
        None,
        0.1,
    ),
    payload_with_fields(f'"note": {DEEP}, "state": "", "user_id": 7.0'): (
        None,
        "",
        None,
        None,
        0.0,
    ),
    payload_with_fields(f'"user_id": [7, {TWICE}], "state": {LONG}'): (
        None,
        None,
        7,
        None,
        0.0,
    ),
    # The only known parser limitation: more than 1,000 nesting levels in an extracted field.
    payload_with_fields(f'"user_id": [7, {DEEP}]'): ("not_json", None, None, None, 0.0),
    payload_with_fields('"state": "draft", "state": "sale"'): (
        None,
        "sale",
        None,
        None,
        0.0,
    ),
    payload_with_fields(f'"amount_untaxed": {TWICE}'): (
        "bad_amount",
        None,
        None,
        None,
        None,
    ),
    payload_with_fields(f'"amount_untaxed": "1", "state": {TWICE}'): (
        "bad_amount",
        None,
        None,
        None,
        None,
    ),
    payload_with_fields('"amount_untaxed": 1e999'): (
        "bad_amount",
        None,
        None,
        None,
        None,
    ),
    payload_with_fields(f'"amount_untaxed": {LONG}'): (
        "bad_amount",
        None,
        None,
        None,
        None,
    ),
    payload_with_fields(f'"state": {TWICE}, "id": "1"'): (
        "bad_id",
        None,
        None,
        None,
        0.0,
    ),
}


def decode_payloads(spark, payloads, *columns):
    rows = [
        (feed_id, datetime(2024, 7, 11), payload)
        for feed_id, payload in enumerate(payloads)
    ]
    messages = decode_messages(create_df(spark, EXTRACT_SCHEMAS["order_feed"], rows))
    return dict(
        zip(
            payloads, rows_of(messages.orderBy("feed_id").select(*columns)), strict=True
        )
    )


def test_rejection_reason_is_first_failed_check(spark):
    # All payloads are synthetic, and most are deliberately malformed.
    cases = {
        None: [
            VALID_PAYLOAD,
            f" \n{VALID_PAYLOAD}\t",
            VALID_PAYLOAD.replace('"id"', '"\\u0069d"'),
            VALID_PAYLOAD.replace("1,", f"{2**63 - 1},", 1),
            payload_with_fields('"note": {"a": [1, {"a": "}"}], "a": 2}, "_seal": 1'),
            payload_with_fields('"amount_untaxed": null, "state": {}, "user_id": "me"'),
        ],
        "not_json": [
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "<html>",
            VALID_PAYLOAD[:-1],
            f"[{VALID_PAYLOAD}]",
            f"{VALID_PAYLOAD}{VALID_PAYLOAD}",
            f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
            f"{VALID_PAYLOAD} x",
            f"{VALID_PAYLOAD}]",
            f'{VALID_PAYLOAD},{{"_seal": 0}}]',
            VALID_PAYLOAD.replace('"', "'"),
            payload_with_fields(""),
            payload_with_fields('"amount_untaxed": NaN'),
            payload_with_fields('"amount_untaxed": 01'),
            payload_with_fields('"note": "raw\nbreak"'),
            payload_with_fields('"user_id": [1,'),
        ],
        "bad_id": [
            "{}",
            VALID_PAYLOAD.replace('"id"', '"ID"'),
            *[
                VALID_PAYLOAD.replace("1,", f"{bad},")
                for bad in ('"1"', "1.0", "1e0", "true", "[1]", 2**63)
            ],
        ],
        "bad_date": [
            '{"id": 1}',
            '{"id": 1, "date_order": 20240531, "amount_untaxed": "n/a"}',
            VALID_PAYLOAD.replace("05-31", "06-31"),
        ],
        "bad_amount": [
            payload_with_fields(f'"amount_untaxed": {bad}')
            for bad in ('"12"', '"false"', '"null"', '""', "true", "[1]", "{}")
        ],
    }
    expected = {
        payload: (reason,) for reason, payloads in cases.items() for payload in payloads
    }
    assert decode_payloads(spark, list(expected), "reason") == expected


def test_decodes_valid_json_edge_cases(spark):
    actual = decode_payloads(
        spark,
        list(PARSER_EDGE_CASES),
        "reason",
        "state",
        "rep_id",
        "rep_name",
        "amount",
    )
    assert list(actual.values()) == list(PARSER_EDGE_CASES.values())


def test_stream_validates_json_edge_cases_like_batch(spark, warehouse, tmp_path):
    rows = [
        (feed_id, datetime(2024, 7, 11), payload)
        for feed_id, payload in enumerate(PARSER_EDGE_CASES)
    ]
    job = FeedUpsertStream(warehouse)
    orders = replay_extract(
        job, Extracts(spark, write_extracts(tmp_path / "in", order_feed=rows)), 1
    )
    assert orders.first().n_versions == 6
    reasons = [
        (feed_id, fields[0])
        for feed_id, fields in enumerate(PARSER_EDGE_CASES.values())
        if fields[0]
    ]
    assert_same_rows(job.quarantine.read().select("feed_id", "reason"), reasons)


def test_malformed_json_detection_matches_stdlib_parser(spark):
    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    # Fuzz a synthetic payload by inserting and deleting characters at every position.
    original = payload_with_fields(
        '"user_id": [7, "A\\u00f1a"], "note": ["x"], "state": "sale", "a": false'
    )
    insertions = ["", *'"\\,:[]{}\n0x', ",]", '\n,"', '\\,"']
    payloads = {
        original[:pos] + insertion + original[pos + num_deleted :]
        for pos in range(len(original) + 1)
        for insertion in insertions
        for num_deleted in (0, 1, 2)
    }
    actual = decode_payloads(spark, list(payloads), "reason")
    assert [
        payload
        for payload in payloads
        if (actual[payload] != ("not_json",)) != is_json_object(payload)
    ] == []


def test_reference_fields_decode_to_id_and_optional_name(spark):
    cases = [
        ([7, ' Zoë "Z"\n'], (7, ' Zoë "Z"\n')),
        ([7, "", "more"], (7, "")),
        ([7, False], (7, None)),
        ([7], (7, None)),
        (0, (0, None)),
        *[(bad, (None, None)) for bad in (False, True, None, "7", 7.0, 2**63)],
        *[(bad, (None, None)) for bad in ([], ["7", "x"], [[7]])],
    ]
    expected = {
        payload_with_fields(f'"user_id": {json.dumps(value)}'): decoded
        for value, decoded in cases
    }
    assert decode_payloads(spark, list(expected), "rep_id", "rep_name") == expected


def test_amounts_preserve_full_precision(spark):
    numbers = ["false", "-12", "0.1", "1.25e3", "0.30000000000000004", "1" + "0" * 45]
    expected = {
        payload_with_fields(f'"amount_untaxed": {n}'): (float(json.loads(n)),)
        for n in numbers
    }
    assert decode_payloads(spark, list(expected), "amount") == expected


def test_every_message_is_stored_or_quarantined(spark, awkward_dir, warehouse):
    raw_df = Extracts(spark, awkward_dir)["order_feed"]
    valid_df = ingest_feed(raw_df, warehouse)
    quarantine_df = spark.read.parquet(warehouse.path("quarantine/order_messages"))
    output_ids = valid_df.select("feed_id").union(quarantine_df.select("feed_id"))
    assert_same_rows(output_ids, rows_of(raw_df.select("feed_id").distinct()))


def test_merge_is_order_independent_and_replay_is_noop(spark, awkward_dir, warehouse):
    extracts = Extracts(spark, awkward_dir)
    messages = rows_of(extracts["order_feed"])
    random.Random(2).shuffle(messages)
    batches = [
        create_df(spark, EXTRACT_SCHEMAS["order_feed"], messages[start::3])
        for start in range(3)
    ]

    orders = CurrentOrdersTable(warehouse)
    orders.start_from(extracts["sales_orders"])
    for batch in batches:
        orders.merge_feed(batch)
    files_before = set(orders.read().inputFiles())
    orders.merge_feed(batches[0])
    assert set(orders.read().inputFiles()) == files_before
    assert_same_rows(orders.read(), fetch_sql_rows(awkward_dir, "FROM $order_upsert"))


def test_small_batch_does_not_rewrite_base_table_until_compaction(
    spark, data_dir, warehouse
):
    def read_base_table():
        return spark.read.parquet(warehouse.path("current_orders")).select(
            *orders.read().columns
        )

    extracts = Extracts(spark, data_dir / "sf0.01")
    orders = CurrentOrdersTable(warehouse)
    expected = fetch_sql_rows(extracts.folder, "FROM $order_upsert")
    orders.start_from(extracts["sales_orders"])
    files_before = set(read_base_table().inputFiles())
    orders.merge_feed(extracts["order_feed"])
    assert set(read_base_table().inputFiles()) == files_before
    assert_same_rows(orders.read(), expected)
    orders.compact()
    assert_same_rows(read_base_table(), expected)


def test_rescore_matches_full_recompute(spark, awkward_dir, warehouse):
    extracts = Extracts(spark, awkward_dir)
    ScoringRun(
        ScoringPlan(extracts, AS_OF, Rules(repeats_add_money=False)), warehouse
    ).publish()
    assert not rescore_after_feed(extracts, warehouse, AS_OF).isEmpty()
    for table, name in (
        (warehouse.snapshots, "rfm_snapshot"),
        (warehouse.thresholds, "rep_thresholds"),
        (warehouse.order_facts, "order_facts"),
    ):
        recompute_sql = f"WITH order_rows AS $order_upsert FROM ${name}"
        assert_same_rows(table.read(), fetch_sql_rows(awkward_dir, recompute_sql))
    assert rescore_after_feed(extracts, warehouse, AS_OF).isEmpty()


def test_rescore_requires_existing_snapshot(example, warehouse):
    with pytest.raises(ValueError, match="no snapshot of 2024-06-30"):
        rescore_after_feed(example, warehouse, AS_OF)
