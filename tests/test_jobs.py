"""Jobs without reference SQL, checked against a brute-force version, an
exact round trip or held-out accuracy."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from reviewlake.operators import fraud, rings
from reviewlake.plans import jobs, studies, warehouse
from reviewlake.sources import adhoc, ingest
from reviewlake.sources.tables import ReviewTables
from reviewlake.streaming import jobs as streams
from tests.compare import rows_of_spark, same_rows


def test_ingest_laws(spark, odd):
    t = ReviewTables(spark, odd)
    b = ingest.clean_businesses(t.raw("business"))
    assert b.count() == b.select("business_id").distinct().count()
    bad = b.filter(F.exists("categories", lambda c: F.trim(c) == "") | (F.size("categories") != F.size(F.array_distinct("categories"))))
    assert bad.count() == 0
    r = t.reviews
    assert r.count() == r.select("review_id").distinct().count()
    q = ingest.review_quarantine(t.raw("review"))
    raw_ids = t.raw("review").select("review_id").distinct().count()
    assert r.count() + q.select("review_id").distinct().count() >= raw_ids
    assert set(x.reason for x in q.select("reason").distinct().collect()) <= {"bad_stars", "bad_date"}


def test_total_checkins_equals_visits(spark, sf001):
    t = ReviewTables(spark, sf001)
    assert jobs.total_checkins(spark, sf001).first()[0] == t.visits.count()
    per_year = jobs.checkins_per_year(spark, sf001).agg(F.sum("checkin_count")).first()[0]
    assert per_year == t.visits.count()


def test_warehouse_counts_match_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="wh-")
    counts = {r.table_name: r.row_count for r in warehouse.load_review_warehouse(spark, sf001, out_dir=out).collect()}
    t = ReviewTables(spark, sf001)
    assert counts["reviews"] == t.reviews.count() and counts["visits"] == t.visits.count()
    assert len(counts) == 7


def test_fraud_study_writes_what_the_single_queries_return(spark, sf001, tmp_path):
    result = studies.review_fraud_study(spark, sf001, out_dir=str(tmp_path))
    assert same_rows(rows_of_spark(result), rows_of_spark(jobs.suspicious_businesses(spark, sf001)))
    (run,) = tmp_path.glob("review_fraud_study/run-*")
    for name in ("five_star_spikes", "ghost_score_distribution", "coordinated_users", "spike_rating_change",
                 "spike_one_star_backlash"):
        written = rows_of_spark(spark.read.parquet(str(run / name)))
        assert same_rows(written, rows_of_spark(getattr(jobs, name)(spark, sf001))), name


def test_chat_log_audit_has_a_row_per_question(spark, tmp_path):
    # Chat turns made up for this test.
    turns = [
        (1, 0, "user", "Show all rows"), (1, 1, "assistant", "```sql\nSELECT x FROM t\n```"),
        (1, 2, "user", "Delete them"), (1, 3, "assistant", "```sql\nDROP TABLE t;\n```"),
        (1, 4, "user", "Anyone there?"),
    ]
    log = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    log.write.parquet(str(tmp_path / "chat_log.parquet"))
    rows = studies.chat_log_audit(spark, str(tmp_path), out_dir=str(tmp_path / "out")).orderBy("turn").collect()
    assert [(r.turn, r.sql, r.limit_added, r.blocked) for r in rows] == [
        (0, "SELECT x FROM t;", True, False), (2, "DROP TABLE t;", True, True), (4, None, None, None)
    ]


def test_export_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="export-")
    df = jobs.top_cities(spark, sf001)
    for fmt in ("csv", "json"):
        path = adhoc.export_result(df, os.path.join(out, f"cities.{fmt}"), fmt)
        back = (spark.read.option("header", "true").schema(df.schema).csv(path) if fmt == "csv"
                else spark.read.schema(df.schema).json(path))
        assert same_rows(rows_of_spark(back), rows_of_spark(df))


def test_run_sql_caps_and_refuses_commands(spark, sf001):
    capped = jobs.run_adhoc_sql(spark, sf001, "SELECT review_id FROM reviews", default_limit=7)
    assert capped.count() == 7
    own = jobs.run_adhoc_sql(spark, sf001, "SELECT review_id FROM reviews LIMIT 3", default_limit=7)
    assert own.count() == 3
    try:
        jobs.run_adhoc_sql(spark, sf001, "DROP TABLE reviews")
        refused = False
    except Exception:
        refused = True
    assert refused


def test_streaming_ingest_survives_restart(spark, sf001):
    """Half the files, a stop, then the rest plus a late repeat of earlier
    rows: the final table equals the batch ingest of everything."""
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "landing")
    raw = ReviewTables(spark, sf001).raw("review")
    parts = raw.randomSplit([0.5, 0.5], seed=7)
    parts[0].repartition(3).write.parquet(os.path.join(src, "a"))
    q = streams.read_stream(spark, os.path.join(src, "*"), "review", max_files_per_trigger=1)
    for query in streams.start_review_ingest(q, f"{work}/reviews", f"{work}/quarantine", f"{work}/ckpt"):
        query.awaitTermination()
    parts[1].repartition(3).write.parquet(os.path.join(src, "b"))
    parts[0].limit(50).write.parquet(os.path.join(src, "c"))
    q = streams.read_stream(spark, os.path.join(src, "*"), "review", max_files_per_trigger=2)
    for query in streams.start_review_ingest(q, f"{work}/reviews", f"{work}/quarantine", f"{work}/ckpt"):
        query.awaitTermination()
    got = spark.read.schema(streams.CLEAN_REVIEW_SCHEMA).parquet(f"{work}/reviews")
    expected = ingest.clean_reviews(raw)
    assert got.count() == got.select("review_id").distinct().count()
    assert same_rows(rows_of_spark(got.select(*ingest.CLEAN_REVIEW_COLUMNS)), rows_of_spark(expected))


def test_stream_spikes_and_visits_equal_batch(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-jobs-")
    t = ReviewTables(spark, sf001)
    spikes = streams.stream_five_star_spikes(spark, sf001, out_dir=out)
    assert same_rows(rows_of_spark(spikes), rows_of_spark(fraud.five_star_spikes(t.reviews)))
    visits = streams.stream_daily_checkins(spark, sf001, out_dir=out)
    batch = t.visits.groupBy("business_id", "checkin_date").agg(F.count(F.lit(1)).alias("visits"))
    assert same_rows(rows_of_spark(visits), rows_of_spark(batch))


def test_rings_match_union_find(spark, sf001):
    t = ReviewTables(spark, sf001)
    scores = fraud.ghost_scores(t.reviews, t.reviewers, jobs._suspicious(t))
    got = {r.user_id: (r.ring_id, r.ring_size, r.ring_businesses) for r in rings.ghost_user_rings(scores).collect()}
    edges = [(r.user_id, r.business_id) for r in rings.ring_edges(scores).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, b in edges:
        ru, rb = find(("u", u)), find(("b", b))
        if ru != rb:
            parent[ru] = rb
    groups = {}
    for u, b in edges:
        g = groups.setdefault(find(("u", u)), (set(), set()))
        g[0].add(u)
        g[1].add(b)
    expected = {}
    for members, businesses in groups.values():
        for u in members:
            expected[u] = (min(members), len(members), len(businesses))
    assert got == expected and len(got) > 0


def test_polarity_model_held_out_quality(spark, sf001):
    out = jobs.review_polarity_model(spark, sf001).collect()
    pos = [r for r in out if r.label == 1]
    neg = [r for r in out if r.label == 0]
    recall1 = sum(r.predicted == 1 for r in pos) / len(pos)
    recall0 = sum(r.predicted == 0 for r in neg) / len(neg)
    assert (recall1 + recall0) / 2 >= 0.80
    assert all(0.0 <= r.probability <= 1.0 and r.predicted == int(r.probability >= 0.5) for r in out)
