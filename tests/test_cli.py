"""The command line, run in-process end to end on small inputs."""

import os

from pyspark.sql import functions as F

from clickpaths.__main__ import main
from clickpaths.schema import MESSAGE
from clickpaths.sources import exports, results

# Made-up click messages: user 1 resolves at page 7 on 2018-02-13, user 2 does not.
VALUES = [
    '{"epochtime": "1518483500000", "userid": "1", "pageid_target": "5", "case_status": "False"}',
    '{"epochtime": "1518483600000", "userid": "1", "pageid_target": "7", "case_status": "True"}',
    '{"epochtime": "1518483700000", "userid": "2", "pageid_target": "7", "case_status": "False"}',
]


def test_ingest_rank_show_count_export(spark, tmp_path, capsys, monkeypatch):
    topic = str(tmp_path / "topic")
    rows = [(v.split('"userid": "')[1][0].encode(), v.encode(), "support-clicks", 0, i, None, 0)
            for i, v in enumerate(VALUES)]
    spark.createDataFrame(rows, MESSAGE).withColumn("timestamp", F.current_timestamp()).write.parquet(topic)

    table, store = str(tmp_path / "master"), str(tmp_path / "store")
    assert main(["ingest", "--table", table, "--checkpoint", str(tmp_path / "cp"),
                 "--message-files", topic, "--once"]) == 0
    monkeypatch.setenv("CLICKPATHS_TABLE", table)
    monkeypatch.setenv("CLICKPATHS_RESULTS", f"{store}/results")
    assert main(["rank", "year=2018/month=02/day=13"]) == 0
    ranked = results.read_ranking(spark, f"{store}/results/year=2018/month=02/day=13")
    assert sorted((r.value, r["count"]) for r in ranked.collect()) == [([5, 7], 1), ([7], 1)]

    assert main(["runs", "--store", store]) == 0
    assert main(["show", "--store", store, "--run", "results/year=2018/month=02/day=13", "--page", "7"]) == 0
    out = capsys.readouterr().out
    assert "results/year=2018/month=02/day=13" in out and "[5, 7]" in out and "self" in out

    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "clickstreams-20180213T000000-1.json").write_text("\n".join(VALUES) + "\n")
    (lines / "clickstreams-20180214T000000-2.json").write_text(VALUES[0] + "\n")
    assert main(["count", "20180213", "--lines", str(lines), "--results", store]) == 0
    folder = [d for d in os.listdir(store) if d.startswith("results-20180213-")]
    assert len(folder) == 1
    assert exports.read_count_csv(spark, f"{store}/{folder[0]}").first()[0] == 2

    assert main(["export", "--table", table, "--out", str(tmp_path / "csv")]) == 0
    assert exports.read_clicks_csv(spark, str(tmp_path / "csv")).count() == 3
