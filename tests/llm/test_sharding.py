import collections
import zlib

from pyspark.sql import functions as F

from stationlab.llm.sharding import assign_shards, document_shards, rendezvous_shard


def test_growth_moves_rows_only_into_the_new_shard_and_weights_hold(spark):
    keys = spark.range(20_000).select(
        rendezvous_shard(F.col("id"), [1, 2, 1]).alias("old"), rendezvous_shard(F.col("id"), [1, 2, 1, 4]).alias("new"))
    rows = keys.collect()
    assert all(r.new in (r.old, 3) for r in rows)
    counts = collections.Counter(r.new for r in rows)
    for shard, weight in enumerate([1, 2, 1, 4]):
        assert abs(counts[shard] / 20_000 - weight / 8) < 0.02


def test_slots_are_gapless_with_nulls_repeats_and_clashing_columns(spark):
    rows = [(i % 300, "x" * (i % 7), i) for i in range(900)] + [(None, None, 0)] * 5
    df = spark.createDataFrame(rows, "id long, shard string, slot int")
    got = assign_shards(df, "id", [1.0, 1.0, 1.0], rows_per_block=50).collect()
    assert len(got) == len(rows)
    slots, homes = collections.defaultdict(list), collections.defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        homes[r.id].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert assign_shards(df.limit(0), "id", [1.0]).count() == 0


def test_document_shards(spark, tmp_path):
    texts = ["", None, "é", "plain text", "plain text"]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_shards(spark, str(tmp_path)).collect()}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        assert (got[i]["size"], got[i].text_crc32, got[i].law) == (len(raw) + 1, zlib.crc32(raw), "key")
        assert got[i].grown_shard in (got[i].shard, 8)
