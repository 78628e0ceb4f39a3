"""Reading sales files: positional and header-bound CSV."""

import os

from railyard.plans import analysis
from railyard.sources.schemas import TICKET_HEADERS
from railyard.sources.stations import clean_station_lookup, read_station_codes
from railyard.sources.tickets import read_sales_by_header, read_ticket_sales, split_bronze

# Made-up sales lines; the second data line repeats the header, the last ends in CRLF.
LINES = [
    ",".join(TICKET_HEADERS),
    "TK1,2024-03-01,09:00:00,Online,Debit Card,None,Standard,Advance,12.50,York,Oxford,2024-03-05,10:00:00,11:00:00,11:20:00,Delayed,Signal failure,Yes",
    ",".join(TICKET_HEADERS),
    "TK2,2024-03-01,09:00:00,Station,Contactless,Adult,First Class,Anytime,99.99,Oxford,Edinburgh,2024-03-05,10:00:00,11:00:00,,Cancelled,,No",
]


def _write(folder, name, lines, ending="\n"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(ending.join(lines) + ending)
    return path


def test_positional_csv_quarantines_header_lines(spark, scratch_dir):
    path = _write(scratch_dir, "sales.csv", LINES, "\r\n")
    accepted, rejected = split_bronze(read_ticket_sales(spark, path))
    assert sorted(r.transaction_id for r in accepted.collect()) == ["TK1", "TK2"]
    assert [r.rejected_column for r in rejected.collect()] == ["date_of_purchase", "date_of_purchase"]


def test_header_bound_csv_feeds_the_analysis_rules(spark, scratch_dir):
    path = _write(scratch_dir, "sales.csv", LINES)
    clean = {r.transaction_id: r for r in analysis.analysis_clean(read_sales_by_header(spark, path)).collect()}
    assert set(clean) == {"TK1", "TK2"}
    assert clean["TK1"].reason_for_delay == "Signal Failure"
    assert clean["TK1"].ticket_type == "Pre-Booked"
    assert clean["TK2"].route_name == "Oxford to Edinburgh Waverley"
    assert clean["TK2"].railcard == "Adult"


def test_station_csv_with_quotes(spark, scratch_dir):
    # Made-up lookup lines with quoted codes and names.
    path = _write(scratch_dir, "stations.csv", ['code,lat,long,station_name', '"EBB",1,2,"Edinburgh"', 'SWI,,,Swindon (Wilts)'])
    rows = sorted(tuple(r) for r in clean_station_lookup(read_station_codes(spark, path)).collect())
    assert rows == [("EBB", "Edinburgh Waverley"), ("SWI", "Swindon")]
