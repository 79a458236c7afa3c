"""The warehouse grown load by load, against full builds."""

from __future__ import annotations

import itertools
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plenaria.plans import refresh
from plenaria.plans import warehouse as wh
from plenaria.sinks.batches import BatchLog, write_batch
from plenaria.sources.tables import forget_table, read_table, register_source

SCALES = ["sf0001", "odd_dir"]


@pytest.fixture(params=SCALES)
def raw(request, spark):
    folder = request.getfixturevalue(request.param)
    return {n: read_table(spark, folder, n) for n in wh.RAW_INPUTS}


def stored():
    return refresh.StoredWarehouse(f"_{uuid.uuid4().hex[:8]}")


def bag(df):
    return Counter(map(tuple, df.collect()))


def refreshed(raw, alignment, to):
    return refresh.refresh_warehouse(raw["member_raw"], alignment, raw["crosswalk_raw"], to)


def files_of(spark, name):
    return {r[0] for r in spark.table(name).select(F.input_file_name()).distinct().collect()}


def test_loads_in_any_split_give_the_full_build(spark, raw):
    alignment = raw["alignment_raw"]
    middle = alignment.agg(F.percentile_approx("data_carga", 0.5)).first()[0]
    old, part = F.col("data_carga") < F.lit(middle), F.pmod(F.xxhash64("data_carga"), F.lit(3)) == 0
    for first in (~old, part):
        to = stored()
        loads = alignment.select("data_carga").distinct().count()
        added = refreshed(raw, alignment.where(first), to)
        facts = {n: files_of(spark, to.table(n)) for n in refresh.FACTS}
        assert added + refreshed(raw, alignment, to) == loads
        for name in refresh.FACTS:
            assert facts[name] <= files_of(spark, to.table(name)), "facts of earlier loads were written again"
            assert bag(refresh.facts(spark, to, name)) == bag(wh.compose(spark, raw, name))
        for name in refresh.MARTS:
            assert bag(spark.table(to.table(name))) == bag(wh.compose(spark, raw, name))
        assert refreshed(raw, alignment, to) == 0
        assert bag(spark.table(to.table("alignment_quarterly_mart"))) == bag(wh.compose(spark, raw, "alignment_quarterly_mart"))


def test_a_new_crosswalk_changes_only_the_facts_of_remapped_ids(spark, raw):
    """Mappings changed, lost, added and repeated, made up from the crosswalk."""
    links, alignment = raw["crosswalk_raw"], raw["alignment_raw"]
    turn = F.pmod(F.xxhash64("id_parlamentar_voz"), F.lit(5))
    changed = links.where(turn != 0).withColumn("id_parlamentar", F.when(turn == 1, "7000001").otherwise(F.concat(F.lit(" "), "id_parlamentar")))
    changed = changed.withColumn("email", F.lit("other")).union(links.where(turn == 2)).union(links.where(turn == 3).withColumn("id_parlamentar", F.lit(None)))
    early = F.pmod(F.xxhash64("data_carga"), F.lit(2)) == 0
    to = stored()
    for crosswalk, loads in ((links, early), (changed, F.lit(True)), (changed.unionByName(links), F.lit(True))):
        now = raw | {"crosswalk_raw": crosswalk, "alignment_raw": alignment.where(loads)}
        earlier = files_of(spark, to.table("alignment_quarterly_fact")) if crosswalk is not links or loads is not early else set()
        refreshed(now, now["alignment_raw"], to)
        assert earlier <= files_of(spark, to.table("alignment_quarterly_fact"))
        for name in refresh.FACTS:
            assert bag(refresh.facts(spark, to, name)) == bag(wh.compose(spark, now, name))
    files = files_of(spark, to.table("alignment_quarterly_fact"))
    refreshed(now | {"crosswalk_raw": now["crosswalk_raw"].withColumn("email", F.lit("new"))}, now["alignment_raw"], to)
    assert files_of(spark, to.table("alignment_quarterly_fact")) == files


@pytest.mark.parametrize("stops_at", range(5))
def test_a_stopped_run_can_be_started_again(spark, sf0001, monkeypatch, stops_at):
    raw = {n: read_table(spark, sf0001, n) for n in wh.RAW_INPUTS}
    to = stored()
    early = F.pmod(F.xxhash64("data_carga"), F.lit(2)) == 0
    refreshed(raw, raw["alignment_raw"].where(early), to)
    before = bag(spark.table(to.table("alignment_quarterly_mart")))

    steps = itertools.count()

    def stopping(function):
        def run(*args):
            if next(steps) == stops_at:
                raise KeyboardInterrupt
            return function(*args)

        return run

    with monkeypatch.context() as m:
        m.setattr(refresh, "write_batch", stopping(refresh.write_batch))
        m.setattr(BatchLog, "commit", stopping(BatchLog.commit))
        m.setattr(refresh, "publish_marts", stopping(refresh.publish_marts))
        with pytest.raises(KeyboardInterrupt):
            refreshed(raw, raw["alignment_raw"], to)
        assert bag(spark.table(to.table("alignment_quarterly_mart"))) == before
    refreshed(raw, raw["alignment_raw"], to)
    assert bag(spark.table(to.table("alignment_quarterly_mart"))) == bag(wh.compose(spark, raw, "alignment_quarterly_mart"))


def test_an_uncommitted_batch_is_replaced(spark):
    name = f"raw.batches_{uuid.uuid4().hex[:8]}"
    log = BatchLog(spark, f"{name}_keys")
    write_batch(spark.range(5), name, 1)
    write_batch(spark.range(3), name, 1)
    assert spark.table(name).count() == 3 and log.last() == 0
    log.commit(spark.range(3), 1)
    assert [r[0] for r in log.new_keys(spark.range(5), "id").orderBy("id").collect()] == [3, 4]
    with pytest.raises(ValueError):
        write_batch(spark.range(3).withColumn("extra", F.lit(1)), name, 2)


def test_appended_loads_leave_the_raw_table_alone(spark, tmp_path):
    schema = "id long, arquivo_origem string"
    spark.createDataFrame([(1, "a"), (1, "a")], schema).write.parquet(f"{tmp_path}/t")
    tag = uuid.uuid4().hex[:8]
    earlier = register_source(spark, f"earlier_{tag}", f"{tmp_path}/t")
    files = files_of(spark, earlier)
    rows = spark.createDataFrame([("b", 2), ("b", 2), (None, 3)], "arquivo_origem string, id long")
    name = f"raw.added_{tag}"

    def same(new):
        return new

    expected = Counter({(1, "a"): 2, (2, "b"): 2, (3, None): 1})
    for _ in range(2):
        assert bag(refresh.append_loads(earlier, rows, "arquivo_origem", same, name)) == expected
    more = rows.union(spark.createDataFrame([("c", 4)], "arquivo_origem string, id long"))
    assert bag(refresh.append_loads(earlier, more, "arquivo_origem", same, name)) == expected + Counter({(4, "c"): 1})
    assert files_of(spark, earlier) == files
    with pytest.raises(ValueError):
        refresh.append_loads(earlier, rows, "arquivo_origem", lambda new: new.drop("id"), name)


def test_a_managed_table_is_never_dropped(spark, tmp_path):
    name = f"kept_{uuid.uuid4().hex[:8]}"
    write_batch(spark.range(4), f"raw.{name}", 1)
    for drop in (lambda: forget_table(spark, f"raw.{name}"), lambda: register_source(spark, name, str(tmp_path))):
        with pytest.raises(ValueError):
            drop()
    assert spark.table(f"raw.{name}").count() == 4


def test_raw_rows_are_picked_without_a_shuffle(spark, capsys):
    alignment = spark.createDataFrame([(1, "a"), (2, "a"), (1, "b"), (2, "b"), (3, None)], "id bigint, data_carga string")
    new = spark.createDataFrame([("b",), (None,)], "data_carga string")
    changed = spark.createDataFrame([(2, ["20"])], "alignment_id int, chamber_ids array<string>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = refresh.rows_to_derive(alignment, new, changed)
        rows.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert bag(rows) == Counter([(1, "b"), (2, "b"), (3, None), (2, "a")])
        assert bag(refresh.rows_to_derive(alignment, new, None)) == Counter([(1, "b"), (2, "b"), (3, None)])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
