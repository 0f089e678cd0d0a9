"""Hand-built cases for each rule with a threshold or a parsing decision.
All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reviewlake.functions.columns import (
    category_list,
    elite_year_list,
    exact_timestamp,
    friend_count,
    tokens_delete,
    tokens_space,
    tokens_unicode,
)
from reviewlake.operators import chatlog, checkins, fraud, income, text, users, weather
from reviewlake.sources.ingest import zip_incomes


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_exact_timestamp(spark):
    vals = ["2017-01-01 10:00:00", "2019-02-30 10:00:00", "2019-02-03 25:61:00", "2016-7-4 9:00",
            "2017-12-11T11:24:40Z", None, "0000-00-00 00:00:00", "2017-01-01 10:00:00\n", "2017-01-01"]
    got = [r[0] for r in one_col(spark, vals).select(exact_timestamp("v")).collect()]
    assert got[0] == dt.datetime(2017, 1, 1, 10, 0, 0)
    assert got[1:] == [None] * 8


def test_elite_years(spark):
    vals = ["2015,2016", "2018, 2019", "2019,20,20,2021", "None", "", None, "20,20,2021", "2016,2016,1999"]
    got = [r[0] for r in one_col(spark, vals).select(elite_year_list("v")).collect()]
    assert got == [[2015, 2016], [2018, 2019], [2019, 2020, 2021], [], [], [], [2020, 2021], [2016]]


def test_friend_count(spark):
    got = [r[0] for r in one_col(spark, ["a, b, c", "None", "", None, "a,,b"]).select(friend_count("v")).collect()]
    assert got == [3, 0, 0, 0, 2]


def test_category_list(spark):
    vals = ["Restaurants, Chinese, , Restaurants,Noodles", None, "Pizza, pizza, ", ""]
    got = [r[0] for r in one_col(spark, vals).select(category_list("v")).collect()]
    assert got == [["Restaurants", "Chinese", "Noodles"], [], ["Pizza", "pizza"], []]


def test_tokenisers(spark):
    row = one_col(spark, ["Café's très-bon", None]).select(
        tokens_delete("v"), tokens_space("v"), tokens_unicode("v")
    ).collect()
    assert list(row[0]) == [["cafs", "trsbon"], ["caf", "s", "tr", "s", "bon"], ["cafés", "trèsbon"]]
    assert list(row[1]) == [[], [], []]


def test_unicode_tokens_split_on_non_breaking_space(spark):
    got = one_col(spark, ["good\u00a0food"]).select(tokens_unicode("v")).first()[0]
    assert got == ["good", "food"]


def reviews(spark, rows):
    """rows: (review_id, business_id, user_id, stars, date, text)."""
    df = spark.createDataFrame(rows, "review_id string, business_id string, user_id string, stars int, d date, text string")
    return df.select(
        "review_id", "business_id", "user_id", "stars", F.col("d").alias("review_date"),
        F.col("d").cast("timestamp_ntz").alias("review_ts"), "text",
    )


def test_five_star_spike_examples(spark):
    day0 = dt.date(2018, 6, 1)
    four_same_day = [(f"a{i}", "A", "u", 5, day0, "") for i in range(4)]
    nine_then_30 = [(f"b{i}", "B", "u", 5, day0 + dt.timedelta(days=i), "") for i in range(9)]
    nine_then_30.append(("b30", "B", "u", 5, day0 + dt.timedelta(days=30), ""))
    nine_then_31 = [(f"c{i}", "C", "u", 5, day0 + dt.timedelta(days=i), "") for i in range(9)]
    nine_then_31.append(("c31", "C", "u", 5, day0 + dt.timedelta(days=31), ""))
    r = reviews(spark, four_same_day + nine_then_30 + nine_then_31)
    got = [tuple(x) for x in fraud.five_star_spikes(r).collect()]
    assert got == [("B", day0, 10)]


def test_checkin_dropoff_example(spark):
    r = reviews(spark, [("r1", "A", "u", 4, dt.date(2019, 1, 10), "")])
    c = spark.createDataFrame(
        [("A", "2019-01-01 10:00:00, 2019-01-02 10:00:00"), ("A", "2019-01-03 10:00:00, 2019-01-10 00:00:00, bad")],
        "business_id string, date string",
    )
    row = checkins.checkin_dropoff(c, r).first()
    assert (row.before_checkins, row.after_checkins, row.dropoff_pct) == (3, 1, 50.0)


def test_monthly_growth_skips_empty_months(spark):
    c = spark.createDataFrame(
        [("A", "2019-01-01 10:00:00, 2019-01-05 10:00:00, 2019-03-01 10:00:00, 2019-03-02 10:00:00, 2019-03-03 10:00:00")],
        "business_id string, date string",
    )
    from reviewlake.sources.ingest import checkin_visits

    rows = {r.month: r for r in checkins.monthly_checkin_growth(c, checkin_visits(c)).collect()}
    assert rows["2019-01"].growth_pct is None and rows["2019-03"].prev_count == 2
    assert rows["2019-03"].growth_pct == 50.0


def test_weather_labels(spark):
    obs = spark.createDataFrame(
        [("S", dt.date(2017, 7, 1), 95.0, 70.0, 0.40, 3.0), ("S", dt.date(2017, 7, 2), 95.0, 70.0, 0.39, 3.0),
         ("S", dt.date(2017, 1, 2), 30.0, 23.0, 0.0, 3.0), ("S", dt.date(2017, 1, 3), None, None, None, None),
         ("S", dt.date(2017, 1, 4), 50.0, 40.0, 0.0, 12.0)],
        "station string, obs_date date, tmax_f double, tmin_f double, prcp_in double, awnd double",
    )
    labels = {(r.weather_date.month, r.weather_date.day): r.weather_label for r in weather.label_weather(obs, "S", 2017).collect()}
    assert labels[(7, 1)] == "Heavy Rain" and labels[(7, 2)] == "Extreme Heat"
    assert labels[(1, 2)] == "Extreme Cold" and labels[(1, 3)] == "Normal" and labels[(1, 4)] == "Strong Wind"


def test_income_level_bounds(spark):
    df = one_col(spark, [39999, 40000, 75000, 120000], "bigint")
    got = [r[0] for r in df.select(income.income_level(F.col("v"))).collect()]
    assert got == ["Low Income", "Middle Income", "High Income", "Very High Income"]


def test_zip_income_lines(spark):
    lines = one_col(spark, [
        '[["NAME","B19013_001E","zip code tabulation area"],',
        '["ZCTA5 19001","52000","19001"],', '["ZCTA5 19002",null,"19002"],', '["ZCTA5 19003","-666666666","19003"],',
        '["ZCTA5 19004","1","19004","x"],', "", '["ZCTA5 19005","80000","19005"]]', '["ZCTA5 19001","51000","19001"],',
    ])
    got = sorted(tuple(r) for r in zip_incomes(lines, "v").collect())
    assert got == [("19001", 52000), ("19005", 80000)]


def test_ghost_score_account_age(spark):
    r = reviews(spark, [("r1", "A", "u1", 5, dt.date(2020, 1, 30), ""), ("r2", "A", "u2", 5, dt.date(2020, 1, 31), "")])
    u = spark.createDataFrame(
        [("u1", dt.date(2020, 1, 1), 3, [], 0), ("u2", dt.date(2020, 1, 1), 3, [], 0)],
        "user_id string, joined_date date, review_count bigint, elite_years array<int>, fans bigint",
    )
    scores = {x.review_id: x.ghost_score for x in fraud.ghost_scores(r, u, spark.createDataFrame([("A",)], "business_id string")).collect()}
    assert scores == {"r1": 5, "r2": 4}


def test_elite_ratio_example(spark):
    rows = [(f"a{i}", dt.date(2015, 3, 1), [2016] if i < 3 else []) for i in range(10)]
    rows += [("b1", dt.date(2016, 3, 1), []), ("b2", dt.date(2016, 3, 1), [])]
    u = spark.createDataFrame(rows, "user_id string, joined_date date, elite_years array<int>")
    cum = users.elite_ratio_per_year(u).first()
    joined = users.elite_ratio_per_year(u, base="joined").first()
    assert (cum.year, cum.elite_ratio_pct, cum.base_users) == (2016, 25.0, 12)
    assert (joined.elite_ratio_pct, joined.regular_count) == (150.0, -1)


def test_word_association_example(spark):
    r = reviews(spark, [("r1", "A", "u", 5, dt.date(2020, 1, 1), "food food service")])
    got = [tuple(x) for x in text.word_associations(r, fraction=1.0).collect()]
    assert got == [("food", "service", 2)]


def test_menu_mentions_phrases(spark):
    r = reviews(spark, [("r1", "A", "u", 5, dt.date(2020, 1, 1), "dim sum and tofu")])
    b = spark.createDataFrame([("A", "n", "c", "s", 10, 4.0, "Chinese")],
                              "business_id string, name string, city string, state string, review_count bigint, "
                              "stars double, categories_text string")
    with_phrases = sorted(tuple(x) for x in text.menu_mentions(r, b).collect())
    without = sorted(tuple(x) for x in text.menu_mentions(r, b, phrases=False).collect())
    assert with_phrases == [("dim sum", 1), ("tofu", 1)] and without == [("tofu", 1)]


def test_top_bigrams_pair_after_stopwords(spark):
    r = reviews(spark, [("r1", "A", "u", 1, dt.date(2020, 1, 1), "cold and soggy fries"),
                        ("r2", "A", "u", 1, dt.date(2020, 1, 1), "bad")])
    got = sorted(x.bigram for x in text.top_bigrams(r).collect())
    assert got == ["cold soggy", "soggy fries"]


def chat(spark, rows):
    return spark.createDataFrame(
        [(c, t, role, txt, dt.datetime(2024, 1, 1)) for c, t, role, txt in rows],
        "conv_id bigint, turn int, role string, text string, logged_at timestamp_ntz",
    )


def test_extract_and_audit_sql(spark):
    # Made-up chat replies for the test.
    log = chat(spark, [
        (1, 1, "assistant", "Here is the SQL:\n```sql\nSELECT created_at FROM t\n```"),
        (1, 3, "assistant", "Sure, DROP TABLE t; SELECT 1;"),
        (1, 5, "assistant", "SQL: SELECT * FROM t LIMIT 5"),
        (1, 7, "assistant", "   "),
    ])
    sql = {r.turn: r.sql for r in chatlog.extract_logged_sql(log).collect()}
    assert sql == {1: "SELECT created_at FROM t;", 3: "DROP TABLE t;", 5: "SELECT * FROM t LIMIT 5;", 7: None}
    audit = {r.turn: r for r in chatlog.audit_logged_sql(log).collect()}
    assert audit[1].checked_sql == "SELECT created_at FROM t LIMIT 50;" and not audit[1].blocked and audit[1].limit_added
    assert audit[3].blocked and not audit[5].limit_added and 7 not in audit


def test_classify_questions_whole_words(spark):
    # Made-up user questions for the test.
    log = chat(spark, [
        (1, 0, "user", "Top Mexican places in Philadelphia"), (1, 2, "user", "  hi there"),
        (1, 4, "user", "Which cities have the most businesses?"), (1, 6, "user", "list open businesses"),
        (1, 8, "user", "best chinese food"), (1, 10, "user", None), (1, 12, "user", "weather today"),
    ])
    got = {r.turn: r.topic for r in chatlog.classify_questions(log).collect()}
    assert got == {0: "mexican", 2: "small_talk", 4: "cities", 6: "open_businesses", 8: "chinese",
                   10: "other", 12: "other"}


def test_conversation_context_keeps_five_latest(spark):
    # Made-up conversation for the test; one repeated row and one missing reply.
    rows = []
    for i in range(7):
        rows.append((1, 2 * i, "user", f"q{i}"))
        if i != 2:
            rows.append((1, 2 * i + 1, "assistant", f"SELECT {i}"))
    rows.append((1, 0, "user", "q0"))
    ctx = {r.turn: r.context for r in chatlog.conversation_context(chat(spark, rows)).collect()}
    assert ctx[0] == []
    last = ctx[12]
    assert [c.question for c in last] == ["q1", "q2", "q3", "q4", "q5"]
    assert last[1].sql is None and last[0].sql == "SELECT 1;"


def test_prefixed_catalog_dialect(spark):
    from reviewlake.sources.ingest import clean_reviews, conform

    # Made-up review in the prefixed column dialect.
    df = spark.createDataFrame(
        [("r1", "u1", "b1", 4, "nice", "2019-05-01 10:00:00", 1, 0, 0)],
        "rev_id string, rev_user_id string, rev_business_id string, rev_stars int, rev_text string, "
        "rev_timestamp string, rev_useful bigint, rev_funny bigint, rev_cool bigint",
    )
    row = clean_reviews(conform(df, "review")).first()
    assert (row.review_id, row.business_id, row.stars, row.review_date) == ("r1", "b1", 4, dt.date(2019, 5, 1))
