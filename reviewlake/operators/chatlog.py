"""Batch analysis of logged text-to-SQL chats: the SQL in each assistant
reply, a limit and read-only audit of it, the topic of each question and the
history a chat would send along. Column expressions only; no logged SQL is
ever run and no model is called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lead-in phrases removed, once each and in this order, from the start of a
# reply (case-insensitive).
LEAD_INS = [
    r"^sql\s*[:\-]?\s*",
    r"^here\s+is\s+the\s+sql\s*[:\-]?\s*",
    r"^here'?s\s+the\s+sql\s*[:\-]?\s*",
    r"^the\s+sql\s+query\s+is\s*[:\-]?\s*",
    r"^sure[,\s:.-]*",
    r"^certainly[,\s:.-]*",
]

# Statements a read-only guard refuses, matched as whole words.
BLOCKED_KEYWORDS = [
    "DROP", "DELETE", "INSERT", "UPDATE", "ALTER", "CREATE", "TRUNCATE", "REPLACE", "MERGE",
    "GRANT", "REVOKE", "LOAD", "EXPORT", "IMPORT", "USE", "MSCK", "DFS", "ADD JAR",
]

# Question topics in rule order; phrases match as whole words.
SMALL_TALK = [
    "how are you", "what are you", "who are you", "can you change", "hello", "hi", "hey",
    "how long it takes", "what is your name", "thank you", "thanks", "good morning", "good night",
]
TOPIC_RULES = [
    ("small_talk", SMALL_TALK),
    ("mexican", ["mexican"]),
    ("cities", ["most businesses", "cities"]),
    ("open_businesses", ["open businesses"]),
    ("chinese", ["chinese"]),
]


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def _phrase_pattern(phrases) -> str:
    alts = "|".join(r"\s+".join(p.split()) for p in phrases)
    return rf"(?U)\b(?:{alts})\b"


def deduplicated(log: DataFrame) -> DataFrame:
    """Log rows equal in (conv_id, turn) are repeated deliveries."""
    return log.dropDuplicates(["conv_id", "turn"])


def sql_from_reply(text: Column) -> Column:
    t = strip_ws(text)
    fence = r"(?is)```sql\s*(.*?)```"
    body = F.when(t.rlike(fence), strip_ws(F.regexp_extract(t, fence, 1))).otherwise(
        strip_ws(F.regexp_replace(t, "```", ""))
    )
    for pattern in LEAD_INS:
        body = F.regexp_replace(body, "(?i)" + pattern, "")
    body = strip_ws(body)
    semi = F.instr(body, ";")
    cut = F.when(semi > 0, F.substring(body, 1, semi)).otherwise(F.concat(body, F.lit(";")))
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("string")).otherwise(strip_ws(cut))


def extract_logged_sql(log: DataFrame) -> DataFrame:
    return deduplicated(log).filter(F.col("role") == "assistant").select(
        "conv_id", "turn", sql_from_reply(F.col("text")).alias("sql")
    )


def audit_columns(sql: Column, default_limit: int = 50) -> list[Column]:
    has_limit = sql.rlike(r"(?i)\bLIMIT\b")
    trimmed = strip_ws(F.regexp_replace(sql, ";+\\z", ""))
    checked = F.when(has_limit, strip_ws(sql)).otherwise(F.concat(trimmed, F.lit(f" LIMIT {default_limit};")))
    upper = strip_ws(F.upper(checked))
    starts = upper.startswith("SELECT") | upper.startswith("WITH") | upper.startswith("SHOW")
    words = "|".join(k.replace(" ", r"\s") for k in BLOCKED_KEYWORDS)
    blocked = ~starts | upper.rlike(rf"\b(?:{words})\b")
    return [
        F.when(sql.isNotNull(), checked).alias("checked_sql"),
        F.when(sql.isNotNull(), ~has_limit).alias("limit_added"),
        F.when(sql.isNotNull(), blocked).alias("blocked"),
    ]


def audit_logged_sql(log: DataFrame, default_limit: int = 50) -> DataFrame:
    sql = extract_logged_sql(log).filter(F.col("sql").isNotNull())
    return sql.select("conv_id", "turn", *audit_columns(F.col("sql"), default_limit))


def topic_of(text: Column) -> Column:
    q = strip_ws(F.lower(text))
    out = None
    for topic, phrases in TOPIC_RULES:
        cond = q.rlike(_phrase_pattern(phrases))
        out = F.when(cond, F.lit(topic)) if out is None else out.when(cond, F.lit(topic))
    return F.when(q.isNull() | (q == ""), F.lit("other")).otherwise(out.otherwise(F.lit("other")))


def classify_questions(log: DataFrame) -> DataFrame:
    return deduplicated(log).filter(F.col("role") == "user").select("conv_id", "turn", topic_of(F.col("text")).alias("topic"))


def question_answer_pairs(log: DataFrame) -> DataFrame:
    """Each user turn with the reply of assistant turn t + 1, if any. The
    reply is found with ``lead`` inside the conversation, not a join."""
    d = deduplicated(log)
    w = Window.partitionBy("conv_id").orderBy("turn")
    nxt_ok = (F.lead("turn").over(w) == F.col("turn") + 1) & (F.lead("role").over(w) == "assistant")
    paired = d.select(
        "conv_id", "turn", "role", "text",
        F.when(nxt_ok, F.lead("text").over(w)).alias("reply"),
        F.coalesce(nxt_ok, F.lit(False)).alias("has_reply"),
    )
    return paired.filter(F.col("role") == "user").select(
        "conv_id", "turn", F.col("text").alias("question"), "has_reply",
        F.when(F.col("has_reply"), sql_from_reply(F.col("reply"))).alias("sql"),
    )


def conversation_context(log: DataFrame, turns: int = 5) -> DataFrame:
    pairs = question_answer_pairs(log)
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(-turns, -1)
    ctx = F.collect_list(F.struct(F.col("question").alias("question"), F.col("sql").alias("sql"))).over(w)
    return pairs.select("conv_id", "turn", "question", ctx.alias("context"))


def chat_log_audit(log: DataFrame, default_limit: int = 50) -> DataFrame:
    pairs = question_answer_pairs(log)
    return pairs.select(
        "conv_id", "turn", topic_of(F.col("question")).alias("topic"), "sql",
        *audit_columns(F.col("sql"), default_limit),
    )


# --- reference SQL (DuckDB, over the raw tables) ---------------------------------


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _reply_sql(text: str) -> str:
    t = _strip(text)
    body = (f"CASE WHEN regexp_matches({t}, '(?is)```sql\\s*(.*?)```') "
            f"THEN {_strip(f'regexp_extract({t}, ' + chr(39) + '(?is)```sql\\s*(.*?)```' + chr(39) + ', 1)')} "
            f"ELSE {_strip(f'replace({t}, ' + chr(39) + '```' + chr(39) + ', ' + chr(39) + chr(39) + ')')} END")
    for p in LEAD_INS:
        quoted = p.replace("'", "''")
        body = f"regexp_replace({body}, '(?i){quoted}', '')"
    body = _strip(body)
    cut = f"CASE WHEN strpos({body}, ';') > 0 THEN substr({body}, 1, strpos({body}, ';')) ELSE {body} || ';' END"
    return f"CASE WHEN {t} IS NULL OR {t} = '' THEN NULL ELSE {_strip(cut)} END"


_LOG = """WITH log AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text FROM chat_log)
"""

EXTRACT_LOGGED_SQL_SQL = _LOG + f"""SELECT conv_id, turn, {_reply_sql("text")} AS sql FROM log WHERE role = 'assistant'"""
