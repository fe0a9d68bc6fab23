"""End-to-end tests from CSV to dashboard on nine synthetic order lines, checked against hand-computed results."""

from datetime import date

import pytest

from tests.support import collect_rows
from tests.tables import HEADER, export, make_raw_line
from tillstar.cli import main
from tillstar.sources.tables import read_table
from tillstar.streaming.loads import StarStream

LINES = """\
O1,5/3/2021,08/03/2021,first class,C2,Renée Ash, consumer ,US,Alton,Ohio,01040,east,P2,furniture,desks,\
"Desk 48"", oak",100,2,0.2,-20
O1,5/3/2021,08/03/2021,first class,C2,Renée Ash,consumer,US,Alton,Ohio,01040,east,P1,GADGETS,add-ons,Cable,50.125,1,0,10
O1,5/3/2021,08/03/2021,first class,C2,Renée Ash,consumer,US,Alton,Ohio,01040,east,P2,furniture,desks,Desk,999,9,0,99
O2,20/12/2020,19/12/2020,same day,C1,Kim Roe,home office,US,Burke,Utah,,west,P1,gadgets,add-ons,Cable v2,200,4,0,50
O3,12/25/2021,28/12/2021,2nd class,C1,Kim Roe,corporate,US,Burke,Utah,N/A,west,P3,gadgets,add-ons,Cable,40,1,0,4
O4,1/6/2022,1/12/2022,same day,C2,Renée Ash,consumer,US,Alton,Ohio,01040,east,P2,furniture,desks,Desk,0.004,1,0.8,-5
O5,2/6/2022,3/6/2022,same day,C2,Renée Ash,consumer,US,Alton,Ohio,01040,east,P1,gadgets,add-ons,Cable,,1,0,1
O6,3/7/2023,4/7/2023,same day,C3,Lee Fox,corporate,US,Cole,Iowa,50001,central,P1,gadgets,add-ons,Cable,30,1,0,3
O7,4/7/2023,5/7/2023,same day,C3,Lee Fox,corporate,US,Cole,Iowa,50001,south,P3,gadgets,add-ons,Cable,10,1,0,1
"""
EXPECTED_LINE_GRAIN_KPIS = [(430.12, 44.0, 7, 61.45, 10.23)]


def run(*args) -> None:
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    """Write four CSVs: the nine lines, a later file of duplicates, one missing product IDs and one too short."""
    folder = tmp_path_factory.mktemp("inbox")
    (folder / "9.csv").write_text(",".join(HEADER) + "\n" + LINES, encoding="latin-1")
    (folder / "10.csv").write_bytes(
        b"\n".join(export([make_raw_line(2), make_raw_line(2)]))
    )
    (folder / "11.csv").write_bytes(
        b"\n".join(
            export([make_raw_line(8), make_raw_line(9)], HEADER[:12] + HEADER[13:])
        )
    )
    (folder / "12.csv").write_bytes(b"\n".join(export([make_raw_line(10)])))
    return folder


@pytest.fixture(scope="module")
def data_dir(spark, inbox, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("data")
    run("run-all", inbox, folder, "--min-rows", 2, "--database", "nine_lines")
    return str(folder)


def test_dimensions_keep_first_values_with_contiguous_surrogate_keys(spark, data_dir):
    def read_dimension(table: str, *columns: str) -> list[tuple]:
        dim_df = spark.table(f"nine_lines.{table}")
        return sorted(collect_rows(dim_df.select(dim_df.columns[0], *columns)))

    assert read_dimension("dim_customer", "segment") == [
        (1, "Consumer"),
        (2, "Home Office"),
        (3, "Corporate"),
    ]
    assert read_dimension("dim_product", "product_name") == [
        (1, 'Desk 48", oak'),
        (2, "Cable"),
        (3, "Cable"),
    ]
    assert read_dimension("dim_location", "postal_code") == [
        (1, "01040"),
        (2, None),
        (3, "50001"),
        (4, "50001"),
    ]
    assert read_dimension("dim_date", "order_date")[::3] == [
        (1, date(2020, 12, 20)),
        (4, date(2022, 6, 2)),
        (7, None),
    ]


def test_archive_and_restore_round_trips_inbox_files(inbox, spark, tmp_path):
    run("archive", inbox, tmp_path)
    run("restore", tmp_path, tmp_path / "restored")
    assert all(
        (tmp_path / "restored" / file.name).read_bytes() == file.read_bytes()
        for file in inbox.iterdir()
    )
