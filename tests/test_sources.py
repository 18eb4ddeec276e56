"""Readers: CSV feeds with missing-value tokens and quoted text, and the
validated batch ingest."""

import datetime as dt

from stationlab.schema import OBSERVATION_COLUMNS
from stationlab.sources.csv_scan import read_csv_typed


def test_csv_tokens_and_quotes(spark, tmp_path):
    header = ",".join(OBSERVATION_COLUMNS)
    values = {c: "NA" for c in OBSERVATION_COLUMNS}
    # Invented feed lines for the test: NA, NaN and an empty field are missing;
    # quoted text keeps its spaces and commas.
    a = dict(values, row_id="1", Date="2020-01-02", Location='" Norvale"', MinTemp="NaN", MaxTemp="1.0E-4",
             WindGustDir="", RainToday='"Yes, "', ingested_at="2020-01-03T04:05:06.123456")
    b = dict(values, row_id="2", Date="2020-02-03", Location="Carrowin", MinTemp="-3.5", WindGustDir="NaN",
             RainTomorrow="No", ingested_at="2020-02-04T00:00:00.000001")
    path = tmp_path / "feed.csv"
    path.write_text("\n".join([header] + [",".join(r[c] for c in OBSERVATION_COLUMNS) for r in (a, b)]) + "\n")
    rows = {r.row_id: r for r in read_csv_typed(spark, str(path)).collect()}
    assert rows[1].Location == " Norvale" and rows[1].MinTemp is None and rows[1].MaxTemp == 1.0e-4
    assert rows[1].WindGustDir is None and rows[1].RainToday == "Yes, " and rows[1].RainTomorrow is None
    assert rows[1].ingested_at == dt.datetime(2020, 1, 3, 4, 5, 6, 123456)
    assert rows[2].Date == dt.date(2020, 2, 3) and rows[2].MinTemp == -3.5 and rows[2].WindGustDir is None
