"""Tests for date repair and customer merging with injected errors. All names and IDs are synthetic."""

import random
from collections import defaultdict
from datetime import date, timedelta

from tests.support import assert_same_rows, records, collect_rows
from tests.tables import BASE_TIMESTAMP, make_raw_line, write_tables
from tillstar.quality import queries
from tillstar.quality.date_repair import with_repaired_dates
from tillstar.sources.tables import read_raw_zone
from tillstar.warehouse.cleaning import clean_lines


def make_dated_line(
    src_pos: int,
    order_date: date,
    days_to_ship: int,
    days_to_upload: int,
    month_first: bool = False,
) -> dict:
    date_format = "%m/%d/%Y" if month_first else "%d/%m/%Y"
    return make_raw_line(
        src_pos,
        order_date=order_date.strftime(date_format),
        ship_date=(order_date + timedelta(days_to_ship)).strftime(date_format),
        uploaded_at=BASE_TIMESTAMP
        + (order_date - BASE_TIMESTAMP.date())
        + timedelta(days_to_ship + days_to_upload),
    )


def test_repairs_injected_month_first_dates(spark, tmp_path):
    rng = random.Random(5)
    expected_dates = {
        n: date(2024, 1, 1) + timedelta(rng.randrange(366)) for n in range(5000)
    }
    injected = set(rng.sample(sorted(expected_dates), 400))
    lines = [
        make_dated_line(
            n,
            day,
            rng.randint(0, 8),
            rng.randint(30, 150) if rng.random() < 0.03 else 1,
            n in injected,
        )
        for n, day in expected_dates.items()
    ]
    data_dir = write_tables(tmp_path, raw_order_lines=lines)

    repaired_df = queries.repair_ambiguous_dates(spark, data_dir).select(
        "src_pos", "order_date", "ship_date"
    )
    mismatches = {
        n for n, day, _ in collect_rows(repaired_df) if day != expected_dates[n]
    }
    assert len(mismatches & injected) <= 4 and len(mismatches - injected) <= 4
    cleaned_df = clean_lines(with_repaired_dates(read_raw_zone(spark, data_dir)))
    assert_same_rows(cleaned_df.select(*repaired_df.columns), repaired_df)


def test_date_repair_reports_verdicts_and_monthly_revenue_impact(spark, tmp_path):
    baseline_lines = [
        make_dated_line(n, date(2024, 1, 13 + n % 10), n % 5, 1) for n in range(10, 200)
    ]
    edge_cases = [
        make_dated_line(1, date(2024, 3, 10), 2, 1),
        make_dated_line(2, date(2024, 3, 10), 2, 1, month_first=True),
        make_dated_line(3, date(2024, 3, 25), 2, 1, month_first=True),
        make_raw_line(4, order_date="31/31/2024"),
        make_raw_line(5, order_date=None, ship_date=None),
    ]
    data_dir = write_tables(tmp_path, raw_order_lines=baseline_lines + edge_cases)
    repaired_df = queries.repair_ambiguous_dates(spark, data_dir)
    assert_same_rows(
        repaired_df.where("src_pos < 10").select("src_pos", "order_date", "verdict"),
        [
            (1, date(2024, 3, 10), "day_first"),
            (2, date(2024, 3, 10), "swapped"),
            (3, date(2024, 3, 25), "recovered"),
            (4, None, "unreadable"),
            (5, None, "unreadable"),
        ],
    )
    assert_same_rows(
        queries.date_repair_by_month(spark, data_dir),
        [
            (date(2024, 3, 1), 2, 0, 200.0),
            (date(2024, 10, 1), 0, 1, -100.0),
            (None, 0, 1, -100.0),
        ],
    )


def test_date_repair_assigns_one_date_per_order(spark, tmp_path):
    baseline_lines = [
        make_dated_line(n, date(2024, 1, 13 + n % 10), n % 5, 1) for n in range(10, 200)
    ]
    date_cases = [
        (date(2024, 3, 10), True),
        (date(2024, 3, 10), True),
        (date(2024, 10, 3), False),
    ]
    order_lines = [
        {**make_dated_line(n, day, 2, 1, month_first), "order_id": "O1"}
        for n, (day, month_first) in enumerate(date_cases)
    ]
    repaired_df = queries.repair_ambiguous_dates(
        spark, write_tables(tmp_path, raw_order_lines=baseline_lines + order_lines)
    )
    assert (
        collect_rows(repaired_df.where("order_id = 'O1'").select("order_date"))
        == [(date(2024, 3, 10),)] * 3
    )


def test_merges_customer_ids_at_edit_distance_one_but_not_two(spark, tmp_path):
    rng, accounts = random.Random(7), []
    for buyer in range(60):
        digits = "".join(rng.sample("12345678", 6))
        pos = rng.randrange(4)
        mistyped = [
            f"{digits[:pos]}9{digits[pos + 1 :]}",
            f"{digits[:pos]}9{digits[pos:]}",
            f"{digits[:pos]}{digits[pos + 1 :]}",
            f"{digits[:pos]}{digits[pos + 1]}{digits[pos]}{digits[pos + 2 :]}",
        ][buyer % 4]
        # Two same-name customers must not merge: one ID is shifted by a position, the other adds an edit to the typo.
        variants = [
            (digits, 9, digits),
            (mistyped, 2, digits),
            (f"{digits[1:]}0", 1, None),
            (f"{mistyped}X", 1, None),
        ]
        accounts += [
            (f"C{key}", f"Kim Roe{buyer}", n, f"C{canonical_id or key}")
            for key, n, canonical_id in variants
        ]
    accounts += [
        (key, "Kim Roe", n, key)
        for key, n in (("C00001234", 60), ("C00002345", 50), ("C00003456", 40))
    ]
    raw_customers = [
        (key, name) for key, name, n_lines, _ in accounts for _ in range(n_lines)
    ]
    lines = [
        make_raw_line(n, customer_id=key, customer_name=name)
        for n, (key, name) in enumerate(raw_customers)
    ]
    merged_df = queries.merge_lookalike_customers(
        spark, write_tables(tmp_path, raw_order_lines=lines)
    )
    assert_same_rows(
        merged_df.select(
            "customer_id", "customer_name", "n_lines", "merged_customer_id"
        ),
        accounts,
    )


def test_merges_fuzzy_duplicates_but_not_distinct_customers(spark, tmp_path):
    stored_customers = [
        (1, "C00001234", "Renée Ashdown"),
        (2, "C00005678", "Kim Roe"),
        (3, "C00005679", "Kim Roe"),
        (4, "C00001234", "Lee Fox"),
    ]
    renee_variants = [
        ("C00001234", "Renée Ashdown"),
        ("c1234 ", "ASHDOWN, RENEE"),
        ("C00001234", "Renée Ashdown & Partners"),
        ("C00001234", "Renée Ashdwn"),
        ("C00001234", None),
        ("C00001243", "Renée Ashdown"),
    ]
    lee_variants = [("C00000004", "Lee Fox"), (None, "Lee Fox")]
    unmatched = [
        ("C00001235", "Max Vale"),
        ("C00009999", "Renée Ashdown"),
        (None, "Kim Roe"),
        (None, None),
    ]
    raw_customers = renee_variants + lee_variants + unmatched
    lines = [
        make_raw_line(n, customer_id=key or "N/A", customer_name=name)
        for n, (key, name) in enumerate(raw_customers)
    ]
    merged_records = records(
        queries.merge_lookalike_customers(
            spark,
            write_tables(
                tmp_path, wh_dim_customer=stored_customers, raw_order_lines=lines
            ),
        )
    )

    clusters = defaultdict(set)
    for record in merged_records:
        buyer = (
            record["buyer"],
            record["merged_customer_key"],
            record["merged_customer_id"],
        )
        clusters[buyer].add(
            record["customer_key"] or (record["customer_id"], record["customer_name"])
        )
    assert {frozenset(members): buyer[1:] for buyer, members in clusters.items()} == {
        frozenset([1, *renee_variants]): (1, "C00001234"),
        frozenset([4, *lee_variants]): (4, "C00000004"),
        frozenset([2]): (2, "C00005678"),
        frozenset([3]): (3, "C00005679"),
        **{frozenset([record]): (None, record[0]) for record in unmatched},
    }
    assert {record["matched_by"] for record in merged_records} == {
        None,
        "id",
        "name",
        "miskeyed_id",
    }


def test_merge_preserves_stored_customers_and_line_count(spark, awkward_dir):
    merged_df = queries.merge_lookalike_customers(spark, awkward_dir)
    stored_df = spark.read.parquet(f"{awkward_dir}/wh_dim_customer.parquet").drop(
        "segment"
    )
    assert_same_rows(
        merged_df.where("origin = 'stored'").select(*stored_df.columns), stored_df
    )
    assert (
        merged_df.selectExpr("sum(n_lines)").first()[0]
        == read_raw_zone(spark, awkward_dir).count()
    )
