"""Result messages for the dashboard, decoding of received messages, snapshots.

Leaderboard messages carry label, negative, neutral and positive in rank
order: as JSON arrays (safe for labels with commas), or in the original
comma-joined string form. Counter messages carry four counts as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.forms import form_field, has_form_field
from postpulse.functions.shares import truncated_percent
from postpulse.operators.tallies import AUTHORS, HASHTAGS, MENTIONS, TALLY_COLUMNS, TOTALS

# Dashboard routes, one per result.
ROUTES = {
    HASHTAGS: "update_most_used_hashtags",
    MENTIONS: "update_most_mentioned_users",
    AUTHORS: "update_most_active_users",
    TOTALS: "update_tweet_counters",
}
COUNTER_ROUTE = ROUTES[TOTALS]
FORM_FIELD = "JSON"


def _ranked_items(top: DataFrame, keys: list[str]) -> DataFrame:
    """Per board and window, the top rows as an array sorted by rank (at most k items)."""
    item = F.struct("rank", "label", "negative", "neutral", "positive")
    return top.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("items"))


def leaderboard_json(items: Column) -> Column:
    """``{"label":[...],"negative":[...],...}`` with JSON arrays in rank order."""
    return F.to_json(F.struct(
        F.transform(items, lambda x: x["label"]).alias("label"),
        F.transform(items, lambda x: x["negative"]).alias("negative"),
        F.transform(items, lambda x: x["neutral"]).alias("neutral"),
        F.transform(items, lambda x: x["positive"]).alias("positive")))


def leaderboard_joined_json(items: Column) -> Column:
    """The original form: each field one string of values joined with ','."""
    def joined(field: str) -> Column:
        return F.array_join(F.transform(items, lambda x: x[field].cast("string")), ",")
    return F.to_json(F.struct(joined("label").alias("label"), joined("negative").alias("negative"),
                              joined("neutral").alias("neutral"), joined("positive").alias("positive")))


def leaderboard_payloads(top: DataFrame, joined: bool = False) -> DataFrame:
    """One message per (board, window) of top-k rows; ``total`` is left out.

    Grouping on (board, window_start, window_end) reuses the partitioning of
    the ranking, so it adds no shuffle.
    """
    items = _ranked_items(top, ["board", "window_start", "window_end"])
    enc = leaderboard_joined_json if joined else leaderboard_json
    return items.select("board", "window_end", enc(F.col("items")).alias("payload"))


def counter_json(total: Column, negative: Column, neutral: Column, positive: Column) -> Column:
    return F.to_json(F.struct(total.cast("string").alias("total"), negative.cast("string").alias("negative"),
                              neutral.cast("string").alias("neutral"), positive.cast("string").alias("positive")))


def counter_payloads(totals: DataFrame) -> DataFrame:
    """One counter message per window of sentiment totals."""
    return totals.select("window_end", counter_json(F.col("total"), F.col("negative"), F.col("neutral"),
                                                    F.col("positive")).alias("payload"))


def sentiment_shares(totals: DataFrame) -> DataFrame:
    """Truncated whole percentages per window; 0 when the total is 0."""
    return totals.select("window_start", "window_end", "total",
                         *[truncated_percent(F.col(c), F.col("total")).alias(f"{c}_pct")
                           for c in ("negative", "neutral", "positive")])


def posts_per_minute(totals: DataFrame, length: int) -> DataFrame:
    """Per window, the posting rate the dashboard's speed gauge shows.

    The window's post total over its length in minutes, truncated to whole
    posts per minute.
    """
    rate = F.floor(F.col("total").cast("double") * F.lit(60.0) / F.lit(float(length)))
    return totals.select("window_start", "window_end", "total", rate.cast("bigint").alias("posts_per_minute"))


def push_messages(boards: DataFrame) -> DataFrame:
    """Four messages per window that has posts: three boards and the counters.

    ``boards`` holds top-k rows and one totals row per window (see
    ``trend_boards``). Rows are grouped per window once (at most 3k + 1
    rows each); a board without rows in a window sends four empty strings.
    """
    item = F.struct("board", "rank", "label", "total", "negative", "neutral", "positive")
    per_window = boards.groupBy("window_start", "window_end").agg(
        F.array_sort(F.collect_list(item)).alias("items"))
    totals = F.filter("items", lambda x: x["board"] == F.lit(TOTALS))
    per_window = per_window.filter(F.size(totals) > 0)
    def of_board(board: str) -> Column:
        return F.filter("items", lambda x: x["board"] == F.lit(board))
    msgs = []
    for board in (HASHTAGS, MENTIONS, AUTHORS):
        items = of_board(board)
        msgs.append(F.struct(F.lit(ROUTES[board]).alias("route"), leaderboard_joined_json(items).alias("payload")))
    t = totals[0]
    msgs.append(F.struct(F.lit(COUNTER_ROUTE).alias("route"),
                         counter_json(t["total"], t["negative"], t["neutral"], t["positive"]).alias("payload")))
    return (per_window.select("window_end", F.explode(F.array(*msgs)).alias("m"))
            .select(F.col("m.route").alias("route"), "window_end", F.col("m.payload").alias("payload")))


def with_emptied_windows(boards: DataFrame, slide: int) -> DataFrame:
    """``boards`` with a totals row of zeros for each window that has no posts while the one before it had some.

    That is when a dashboard has to be cleared; further empty windows change nothing.
    Each window's successor gets zeros, which its totals row, if any, absorbs.
    """
    later = lambda c: F.timestamp_seconds(F.unix_seconds(c) + slide).alias(c)
    zeros = boards.filter(F.col("board") == TOTALS).select(
        "board", later("window_start"), later("window_end"), "rank", "label", *[F.lit(0).cast("bigint").alias(c) for c in TALLY_COLUMNS])
    return (boards.select(*zeros.columns).unionByName(zeros)
            .groupBy("board", "window_start", "window_end", "rank", "label")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in TALLY_COLUMNS]))


# ---------------------------------------------------------------- received messages

_BOARD_SCHEMA = "struct<label:variant,total:variant,negative:variant,neutral:variant,positive:variant>"


def _split_list(s: Column) -> Column:
    """Split on ','; the empty string is the empty list."""
    return F.when(s == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(s, ",", -1))


def decode_updates(updates: DataFrame) -> DataFrame:
    """Received messages with their decoded fields and the first problem found.

    Adds ``reason`` (NULL for a usable message) and the four string arrays
    ``s_label``/``s_total``, ``s_negative``, ``s_neutral``, ``s_positive``.
    """
    body = "form_body"
    doc = F.try_parse_json(form_field(body, FORM_FIELD))
    d = updates.withColumn("_doc", doc).withColumn(
        "_obj", F.coalesce(F.col("_doc").isNotNull()
                           & F.regexp_like(form_field(body, FORM_FIELD), F.lit(r"^[ \t\r\n]*\{")), F.lit(False)))

    def s(name: str) -> Column:
        return F.expr(f"CASE WHEN schema_of_variant(variant_get(_doc, '$.{name}')) = 'STRING' "
                      f"THEN variant_get(_doc, '$.{name}', 'string') END")
    is_counter = F.col("route") == F.lit(COUNTER_ROUTE)
    head = F.when(is_counter, s("total")).otherwise(s("label"))
    d = d.withColumn("_head", head).withColumn("_neg", s("negative")).withColumn(
        "_neu", s("neutral")).withColumn("_pos", s("positive"))
    fields_ok = (F.col("_head").isNotNull() & F.col("_neg").isNotNull()
                 & F.col("_neu").isNotNull() & F.col("_pos").isNotNull())
    d = (d.withColumn("s_label", F.when(fields_ok & ~is_counter, _split_list(F.col("_head"))))
         .withColumn("s_total", F.when(fields_ok & is_counter, _split_list(F.col("_head"))))
         .withColumn("s_negative", F.when(fields_ok, _split_list(F.col("_neg"))))
         .withColumn("s_neutral", F.when(fields_ok, _split_list(F.col("_neu"))))
         .withColumn("s_positive", F.when(fields_ok, _split_list(F.col("_pos")))))
    n_label = F.size(F.col("s_label"))
    lengths_differ = (~is_counter) & ((F.size("s_negative") != n_label) | (F.size("s_neutral") != n_label)
                                      | (F.size("s_positive") != n_label))
    counts = F.concat(F.coalesce(F.col("s_total"), F.array().cast("array<string>")),
                      F.col("s_negative"), F.col("s_neutral"), F.col("s_positive"))
    bad_number = F.exists(counts, lambda x: ~F.regexp_like(x, F.lit(r"^[0-9]+\z")))
    reason = (F.when(F.col(body).isNull(), F.lit("no_body"))
              .when(~has_form_field(body, FORM_FIELD), F.lit("no_json_field"))
              .when(~F.col("_obj"), F.lit("bad_json"))
              .when(~fields_ok, F.lit("missing_field"))
              .when(lengths_differ, F.lit("length_mismatch"))
              .when(bad_number, F.lit("bad_number")))
    return d.withColumn("reason", reason).drop("_doc", "_obj", "_head", "_neg", "_neu", "_pos")


SERIES = ["s_label", "s_total", "s_negative", "s_neutral", "s_positive"]


def is_valid_message(decoded: DataFrame) -> Column:
    """Valid for display: a JSON field holding an object whose four fields are strings."""
    return F.col("s_negative").isNotNull()


def chart_series(decoded: DataFrame) -> DataFrame:
    return (decoded.filter(is_valid_message(decoded))
            .select("dashboard_id", "received_at", "route", *SERIES))


def update_message_audit(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).select("dashboard_id", "received_at", "route", "reason")


def counter_message_shares(decoded: DataFrame) -> DataFrame:
    """Percentages from each valid counter message holding exactly one integer per field.

    A total beyond 64 bits is NULL, as is a percentage beyond 32 bits.
    """
    def one_int(c: str) -> Column:
        return (F.size(c) == 1) & F.regexp_like(F.col(c)[0], F.lit(r"^[0-9]+\z"))
    c = decoded.filter(is_valid_message(decoded) & (F.col("route") == COUNTER_ROUTE)
                       & one_int("s_total") & one_int("s_negative") & one_int("s_neutral")
                       & one_int("s_positive"))
    nums = {k: F.col(f"s_{k}")[0].try_cast("decimal(38,0)") for k in ("total", "negative", "neutral", "positive")}
    return c.select("dashboard_id", "received_at", nums["total"].try_cast("bigint").alias("total"),
                    *[truncated_percent(nums[k], nums["total"]).alias(f"{k}_pct")
                      for k in ("negative", "neutral", "positive")])


def dashboard_latest_state(decoded: DataFrame) -> DataFrame:
    """The newest valid message per dashboard and route (greatest body on equal times).

    ``max_by`` keeps one candidate per group in the partial aggregate, so a
    busy dashboard never gathers its history in one task.
    """
    valid = decoded.filter(is_valid_message(decoded))
    order = F.struct("received_at", "form_body")
    payload = F.struct("received_at", *SERIES)
    latest = valid.groupBy("dashboard_id", "route").agg(F.max_by(payload, order).alias("m"))
    return latest.select("dashboard_id", "route", "m.received_at", *[f"m.{c}" for c in SERIES])


def dashboard_state_history(decoded: DataFrame) -> DataFrame:
    """Periods in which a dashboard's route showed the same arrays.

    Messages received at the same time count once, as the greatest body. A message
    starts a period if its arrays differ from those shown before it; the period
    lasts until the next one starts, and the last has no end.
    """
    shown = (decoded.filter(is_valid_message(decoded))
             .groupBy("dashboard_id", "route", "received_at")
             .agg(F.max_by(F.struct(*SERIES), "form_body").alias("series")))
    w = Window.partitionBy("dashboard_id", "route").orderBy("received_at")
    starts = (shown.withColumn("_before", F.lag("series").over(w))
              .filter(~F.col("series").eqNullSafe(F.col("_before"))))
    return starts.select("dashboard_id", "route", F.col("received_at").alias("shown_from"),
                         F.lead("received_at").over(w).alias("shown_until"), *[f"series.{c}" for c in SERIES])


def snapshot_window(boards: DataFrame, window_start, window_end) -> DataFrame:
    """Rows of one window, with a zero totals row when the window has no posts.

    A zero totals row is added and rows are summed per (board, rank, label):
    board rows are unique there and pass unchanged, and the totals row (rank
    and label NULL) absorbs the zero row. One aggregation, one read of
    ``boards``.
    """
    sel = boards.filter((F.col("window_start") == F.lit(window_start)))
    zero = boards.sparkSession.createDataFrame(
        [(TOTALS, window_start, window_end, None, None, 0, 0, 0, 0)],
        "board string, window_start timestamp, window_end timestamp, rank bigint, label string, "
        "total bigint, negative bigint, neutral bigint, positive bigint")
    return (sel.unionByName(zero)
            .groupBy("board", "window_start", "window_end", "rank", "label")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("total", "negative", "neutral", "positive")]))
