"""Mood tallies, 6-second panes, sliding windows, ranking and top-k.

Sliding windows overlap: with 900 s windows sliding by 6 s every row lies in
150 windows. Rather than copying every row into all of them, rows are first
tallied per tumbling pane of one slide (partial aggregation absorbs hot
labels before the shuffle), and each pane tally is then added to the 150
windows that contain it ("panes", Li et al., SIGMOD Record 2005).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.entities import HASHTAG, MENTION, entity_labels
from postpulse.session import written

HASHTAGS, MENTIONS, AUTHORS, TOTALS = "hashtags", "mentions", "authors", "totals"
BOARDS = (HASHTAGS, MENTIONS, AUTHORS)
ALL_BOARDS = (HASHTAGS, MENTIONS, AUTHORS, TOTALS)

WINDOW_LENGTH = 900
SLIDE = 6
TOP_K = 10
RUN_DOUBLINGS = 6  # the longest run of windows whose labels are ranked together has 2**6
ROWS_PER_TASK = 2_000_000  # that one task ranks

TALLY_COLUMNS = ["total", "negative", "neutral", "positive"]


def mood_sums() -> list[Column]:
    """count and mood sums as BIGINT, so total = negative + neutral + positive."""
    return [F.count(F.lit(1)).cast("bigint").alias("total"),
            F.sum("negative").cast("bigint").alias("negative"),
            F.sum("neutral").cast("bigint").alias("neutral"),
            F.sum("positive").cast("bigint").alias("positive")]


def tally_sums() -> list[Column]:
    """Sums of existing tallies (to combine panes or partial results)."""
    return [F.sum(c).cast("bigint").alias(c) for c in TALLY_COLUMNS]


def mood_tally(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows and mood sums per key; partial and final hash aggregation."""
    return df.groupBy(*keys).agg(*mood_sums())


def board_entries(scored: DataFrame, boards=ALL_BOARDS, time_col: str = "event_time") -> DataFrame:
    """One (board, label) row per thing a post adds to a board.

    A hashtag or mention per occurrence, the author once (when known) and one
    label-less row for the totals. The post's time and mood ride along. The
    post is read once for all boards.
    """
    parts = []
    if HASHTAGS in boards:
        parts.append(F.transform(entity_labels(F.col("text"), HASHTAG),
                                 lambda x: F.struct(F.lit(HASHTAGS).alias("board"), x.alias("label"))))
    if MENTIONS in boards:
        parts.append(F.transform(entity_labels(F.col("text"), MENTION),
                                 lambda x: F.struct(F.lit(MENTIONS).alias("board"), x.alias("label"))))
    if AUTHORS in boards:
        parts.append(F.when(F.col("screen_name").isNotNull(),
                            F.array(F.struct(F.lit(AUTHORS).alias("board"), F.col("screen_name").alias("label"))))
                     .otherwise(F.array().cast("array<struct<board:string,label:string>>")))
    if TOTALS in boards:
        parts.append(F.array(F.struct(F.lit(TOTALS).alias("board"), F.lit(None).cast("string").alias("label"))))
    items = parts[0] if len(parts) == 1 else F.concat(*parts)
    return (scored.select(F.col(time_col).alias("t"), "negative", "neutral", "positive",
                          F.explode(items).alias("e"))
            .select(F.col("e.board").alias("board"), F.col("e.label").alias("label"), "t",
                    "negative", "neutral", "positive"))


AUTHOR_MENTIONS = "author_mentions"


def author_mention_entries(scored: DataFrame, time_col: str = "event_time") -> DataFrame:
    """One (board, label) row per mention in a post whose author is known.

    The label is the author and the mention joined by a space. A mention is a
    space token, so it never holds a space, and the pair splits back at the
    last space (``pair_author`` and ``pair_mention``).
    """
    return (scored.filter(F.col("screen_name").isNotNull())
            .select(F.col(time_col).alias("t"), "screen_name", "negative", "neutral", "positive",
                    F.explode(entity_labels(F.col("text"), MENTION)).alias("m"))
            .select(F.lit(AUTHOR_MENTIONS).alias("board"), F.concat_ws(" ", "screen_name", "m").alias("label"),
                    "t", "negative", "neutral", "positive"))


def pair_author(label: Column) -> Column:
    """The author part of an author-mention label (before the last space)."""
    return F.regexp_extract(label, r"^(.*) ", 1)


def pair_mention(label: Column) -> Column:
    """The mention part of an author-mention label (after the last space)."""
    return F.substring_index(label, " ", -1)


def pane_start(t: Column, slide: int = SLIDE) -> Column:
    """Start of the epoch-aligned tumbling pane of ``slide`` seconds holding ``t``."""
    step = slide * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(t) / F.lit(step)) * F.lit(step))


def pane_tallies(entries: DataFrame, slide: int = SLIDE) -> DataFrame:
    """Tallies per (board, pane, label); rows without a time belong to no pane."""
    return (entries.filter(F.col("t").isNotNull())
            .withColumn("pane_start", pane_start(F.col("t"), slide))
            .groupBy("board", "pane_start", "label").agg(*mood_sums()))


def windows_from_panes(panes: DataFrame, length: int = WINDOW_LENGTH, slide: int = SLIDE,
                       block: int | None = None) -> DataFrame:
    """Sliding-window tallies from pane tallies, without summing copies of panes.

    Windows are epoch-aligned ``[window_start, window_start + length)``. A
    pane starting at p lies in the windows starting from p - length + slide
    up to p. So per (board, label) it adds its tally at window start
    p - length + slide and removes it again at p + slide. Running sums of
    these changes, ordered by window start, give the tally of every window
    between two changes; each such stretch with a non-zero tally is expanded
    into its windows. Only the output rows are produced, and no aggregation
    runs over the 150 copies of every pane.

    The running sum partitions by (board, label). One label's changes are at
    most two per pane, so a label present all the time costs two rows per
    pane of the time span, however many posts carry it. For very long time spans,
    ``block`` seconds of window starts are summed apart from the others.
    """
    return windows_from_spans(pane_spans(panes, length, slide), length, slide, block)


def pane_spans(panes: DataFrame, length: int = WINDOW_LENGTH, slide: int = SLIDE) -> DataFrame:
    """Pane tallies with the first and the last start of the windows that they count in."""
    if length % slide:
        raise ValueError("window length must be a multiple of the slide")
    start_s = F.unix_seconds("pane_start")
    return panes.withColumn("first_ws", start_s - F.lit(length - slide)).withColumn("last_ws", start_s)


def cut_spans(spans: DataFrame, slide: int, block: int) -> DataFrame:
    """Spans of window starts cut where a new ``_block`` of ``block`` seconds begins, so that none lies in two."""
    number = F.explode(F.sequence(F.floor(F.col("first_ws") / block), F.floor(F.col("last_ws") / block)))
    return (spans.select("*", number.alias("_block"))
            .withColumn("first_ws", F.greatest("first_ws", F.col("_block") * block))
            .withColumn("last_ws", F.least("last_ws", (F.col("_block") + 1) * block - slide)))


def cut_stretches(stretches: DataFrame, slide: int, block: int) -> DataFrame:
    """Stretches cut where a new ``_block`` of ``block`` seconds of window starts begins."""
    spans = stretches.withColumn("first_ws", F.col("ws")).withColumn("last_ws", F.col("next_ws") - F.lit(slide))
    return (cut_spans(spans, slide, block).withColumn("ws", F.col("first_ws"))
            .withColumn("next_ws", F.col("last_ws") + F.lit(slide)).drop("first_ws", "last_ws"))


def stretches_from_spans(spans: DataFrame, slide: int = SLIDE, block: int | None = None) -> DataFrame:
    """Stretches of windows, starting from ``ws`` to before ``next_ws``, in which a label's tally stays the same.

    ``spans`` are tallies that count in the windows starting from ``first_ws`` to ``last_ws``.
    With ``block``, a multiple of the slide, a label's history is summed in blocks of
    that many seconds, by different tasks.
    """
    label = ["board", "label"]
    if block:
        spans, label = cut_spans(spans, slide, block), ["board", "label", "_block"]
    # Both changes of a span come out of one generator, so the spans are read once.
    add = F.struct(F.col("first_ws").alias("ws"), *[F.col(c).alias(c) for c in TALLY_COLUMNS])
    drop = F.struct((F.col("last_ws") + F.lit(slide)).alias("ws"), *[(-F.col(c)).alias(c) for c in TALLY_COLUMNS])
    changes = (spans.repartition(*label).select(*label, F.inline(F.array(add, drop)))
               .groupBy(*label, "ws").agg(*tally_sums()))
    w = Window.partitionBy(*label).orderBy("ws")
    running = changes.select(
        "board", "label", "ws",
        F.lead("ws").over(w).alias("next_ws"),
        *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint").alias(c)
          for c in TALLY_COLUMNS])
    return running.filter(F.col("total") > 0)


def windows_of_stretches(stretches: DataFrame, length: int = WINDOW_LENGTH, slide: int = SLIDE,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per window of each stretch, with the columns ``keep`` of the stretch."""
    return (stretches.select("board", "label", *keep, *TALLY_COLUMNS,
                             F.explode(F.sequence("ws", F.col("next_ws") - F.lit(slide), F.lit(slide))).alias("ws"))
            .select("board", F.timestamp_seconds("ws").alias("window_start"),
                    F.timestamp_seconds(F.col("ws") + F.lit(length)).alias("window_end"),
                    "label", *keep, *TALLY_COLUMNS))


def windows_from_spans(spans: DataFrame, length: int = WINDOW_LENGTH, slide: int = SLIDE,
                       block: int | None = None) -> DataFrame:
    """Tallies of all windows from tallies that count in the windows starting from ``first_ws`` to ``last_ws``."""
    return windows_of_stretches(stretches_from_spans(spans, slide, block), length, slide)


def sliding_tallies(entries: DataFrame, length: int = WINDOW_LENGTH, slide: int = SLIDE,
                    block: int | None = None) -> DataFrame:
    """(board, window, label) tallies of board entries; panes first, then windows."""
    return windows_from_panes(pane_tallies(entries, slide), length, slide, block)


def rank_boards(tallies: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Rank within each (board, window) by total descending, then label ascending.

    Labels compare by code point (Spark compares UTF-8 bytes, the same order),
    so ranks are distinct and gapless.
    """
    partition = partition or ["board", "window_start"]
    w = Window.partitionBy(*partition).orderBy(F.desc("total"), F.asc("label"))
    return tallies.withColumn("rank", F.row_number().over(w).cast("bigint"))


def label_counts(panes: DataFrame, length: int = WINDOW_LENGTH, slide: int = SLIDE) -> tuple[int, int]:
    """About how many labels one window of ``length`` seconds, and all windows together, may hold at most.

    A window lies in two neighbouring periods of its length, whose labels are
    estimated in bounded memory. Two numbers reach the driver.
    """
    period = F.floor(F.unix_seconds("pane_start") / length)
    found = (panes.groupBy("board", period).agg(F.approx_count_distinct("label").alias("labels"))
             .agg(F.max("labels"), F.sum("labels")).first())
    return 2 * (found[0] or 0), 2 * (found[1] or 0) * (length // slide)


def rank_panes(panes: DataFrame, rows_per_task: int = ROWS_PER_TASK, length: int = WINDOW_LENGTH,
               slide: int = SLIDE) -> DataFrame:
    """Every label of every window, ranked by ``rank_boards``.

    What is shuffled are stretches of windows with the same tally, cut into short blocks of
    time; their windows come out only in the task that ranks them. A block, and a
    task, has few enough rows to be sorted in memory. Windows that alone have more are
    ranked by several tasks.
    """
    largest, rows = label_counts(panes, length, slide)
    stretches = stretches_from_spans(pane_spans(panes, length, slide), slide)
    if largest > rows_per_task:
        return rank_large_boards(windows_of_stretches(stretches, length, slide), rows_per_task)
    block = slide * max(1, min(length // slide, rows_per_task // max(1, largest)))
    tasks = max(panes.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task))
    blocks = cut_stretches(stretches, slide, block).repartition(tasks, "board", "_block")
    windows = windows_of_stretches(blocks, length, slide, keep=("_block",))
    return rank_boards(windows, ["board", "_block", "window_start"]).drop("_block")


def rank_large_boards(tallies: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rank_boards`` for windows with more labels than one task should rank.

    All rows are put into the order of board, window and rank, cut into ranges. Each
    range numbers its rows, and the rows that its first window has in earlier ranges
    are added. No task holds more than a range, and ranks are the same as those of
    ``rank_boards``.
    """
    group, best_first = ["board", "window_start"], [F.desc("total"), F.asc("label")]
    tallies = written(tallies, "tallies")
    ranges = max(1, -(-tallies.count() // rows_per_task))
    ranged = written(tallies.repartitionByRange(ranges, *group, *best_first).withColumn("_range", F.spark_partition_id()), "ranked")
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy(*group, "_range").agg(F.count("*").alias("_rows"))
              .select(*group, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*group, "_range").orderBy(*best_first)
    return (ranged.join(before, [*group, "_range"])
            .withColumn("rank", (F.col("_before") + F.row_number().over(within)).cast("bigint")).drop("_range", "_before"))


def top_k(tallies: DataFrame, k: int = TOP_K, partition: list[str] | None = None) -> DataFrame:
    """The first k ranks of each board and window.

    The filter on ``row_number`` lets Spark cut each group to k rows before
    the shuffle (a window group limit), so a window with very many labels
    never reaches one task whole.
    """
    return rank_boards(tallies, partition).filter(F.col("rank") <= k)


def aligned_runs(stretches: DataFrame, slide: int = SLIDE, doublings: int = RUN_DOUBLINGS) -> DataFrame:
    """Stretches of windows cut into few aligned runs.

    A run holds 1, 2, 4 ... or 2**doublings windows and starts at a multiple of its
    length, so of two runs either one lies in the other or they are apart.
    """
    longest = 1 << doublings
    first, end = F.col("ws") / (F.col("_windows") * slide), F.col("next_ws") / (F.col("_windows") * slide)
    at_ends = F.array_compact(F.array(F.when(F.pmod("_first", F.lit(2)) == 1, F.col("_first")),
                                      F.when(F.pmod("_end", F.lit(2)) == 1, F.col("_end") - 1)))
    numbers = F.when(F.col("_windows") == longest, F.sequence("_first", F.col("_end") - 1)).otherwise(at_ends)
    return (stretches.select("*", F.explode(F.array(*[F.lit(1 << n) for n in range(doublings + 1)])).alias("_windows"))
            .select("*", F.ceil(first).alias("_first"), F.floor(end).alias("_end")).filter(F.col("_first") < F.col("_end"))
            .select("board", "label", *TALLY_COLUMNS, "_windows", F.explode(numbers).alias("_number"))
            .select("board", "label", *TALLY_COLUMNS, (F.col("_number") * F.col("_windows") * slide).alias("ws"),
                    ((F.col("_number") + 1) * F.col("_windows") * slide).alias("next_ws")))


def contenders(stretches: DataFrame, k: int = TOP_K, slide: int = SLIDE, doublings: int = RUN_DOUBLINGS) -> DataFrame:
    """``stretches`` without the parts that can't be among the k best labels of any window.

    Time is cut into blocks of 2**doublings windows. If k labels never fall below some
    total in any window of a block, a smaller total can't be among the k best there.
    """
    block = slide << doublings
    parts = cut_stretches(stretches, slide, block)
    # No total is below 1, so labels that fall to 1 would exclude nothing.
    lowest = (parts.filter(F.col("total") > 1).groupBy("board", "_block", "label")
              .agg(F.min("total").alias("total"), F.sum(F.col("next_ws") - F.col("ws")).alias("_seconds"))
              .filter(F.col("_seconds") == block))
    needed = (top_k(lowest, k, ["board", "_block"]).filter(F.col("rank") == k)
              .select("board", "_block", F.col("total").alias("_needed")))
    return (parts.join(needed, ["board", "_block"], "left")
            .filter(F.col("_needed").isNull() | (F.col("total") >= F.col("_needed"))).drop("_block", "_needed"))


def top_k_of_spans(spans: DataFrame, k: int = TOP_K, length: int = WINDOW_LENGTH, slide: int = SLIDE,
                   only_contenders: bool = False) -> DataFrame:
    """``top_k`` of the windows of ``spans``, without a row for every label of every window.

    A label's tally stays the same over a stretch of windows, 150 for one that is used
    once. Each stretch is cut into a few aligned runs of windows, and only the k best
    labels of a run can be among the k best of its windows. So ranking takes some seven rows
    instead of 150, and only the runs' best labels are spread over their windows.

    With ``only_contenders`` the stretches are written to the shared folder first, so that
    those of ``contenders`` alone are sorted: worth it for large inputs, not for small batches.
    """
    stretches = stretches_from_spans(spans, slide)
    if only_contenders:
        stretches = contenders(written(stretches, "stretches"), k, slide)
    best = top_k(aligned_runs(stretches, slide), k, ["board", "ws", "next_ws"])
    return top_k(windows_of_stretches(best, length, slide), k)


def top_k_of_panes(panes: DataFrame, k: int = TOP_K, length: int = WINDOW_LENGTH, slide: int = SLIDE) -> DataFrame:
    """The first k ranks of each board and sliding window, from pane tallies."""
    return top_k_of_spans(pane_spans(panes, length, slide), k, length, slide)


def top_k_of_entries(entries: DataFrame, k: int = TOP_K, length: int = WINDOW_LENGTH, slide: int = SLIDE) -> DataFrame:
    """The first k ranks of each board and sliding window, from board entries."""
    return top_k_of_panes(pane_tallies(entries, slide), k, length, slide)


def with_earlier_total(tallies: DataFrame, lag: int = WINDOW_LENGTH) -> DataFrame:
    """Adds ``previous_total``: the label's total in the window starting ``lag`` seconds earlier.

    A range frame of exactly -lag seconds over the window start, partitioned
    by (board, label) like the running sums that produce the tallies, so no
    further shuffle is needed. A label absent then has 0.
    """
    w = (Window.partitionBy("board", "label").orderBy(F.unix_seconds("window_start"))
         .rangeBetween(-lag, -lag))
    return tallies.withColumn("previous_total", F.coalesce(F.sum("total").over(w), F.lit(0)).cast("bigint"))


def top_rising(tallies: DataFrame, k: int = TOP_K, lag: int = WINDOW_LENGTH) -> DataFrame:
    """Per board and window, the k labels whose total grew most since ``lag`` seconds earlier.

    Only labels that grew count; ties go to the larger total, then the label.
    The cut to k rows per window happens before the shuffle, as in ``top_k``.
    """
    grown = (with_earlier_total(tallies, lag)
             .withColumn("growth", F.col("total") - F.col("previous_total"))
             .filter(F.col("growth") > 0))
    w = Window.partitionBy("board", "window_start").orderBy(F.desc("growth"), F.desc("total"), F.asc("label"))
    return grown.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k)


BOARD_COLUMNS = ["board", "window_start", "window_end", "rank", "label", *TALLY_COLUMNS]


def trend_boards(entries: DataFrame, k: int = TOP_K, length: int = WINDOW_LENGTH,
                 slide: int = SLIDE) -> DataFrame:
    """Top-k rows of the three boards and one totals row (rank, label NULL) per window."""
    return unranked_totals(top_k_of_entries(entries, k, length, slide))


def top_k_with_totals(tallies: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k rows of the three boards plus the totals row (rank NULL) of each window.

    The totals board has one row per window, so it passes the same top-k cut
    at rank 1 and then has its rank cleared. One ranking over all four boards
    keeps the tallies a single pass: filtering the boards and the totals
    apart would let each filter reach the scan and compute the tallies twice.
    """
    return unranked_totals(top_k(tallies, k))


def unranked_totals(top: DataFrame) -> DataFrame:
    """Board rows whose totals rows have no rank."""
    return top.withColumn("rank", F.when(F.col("board") != TOTALS, F.col("rank"))).select(*BOARD_COLUMNS)


FIRST, FINAL = "first", "final"


def late_board_changes(scored: DataFrame, allowance: int = SLIDE, k: int = TOP_K, length: int = WINDOW_LENGTH,
                       slide: int = SLIDE) -> DataFrame:
    """Per board and window, what the final top k has that the board first shown had not.

    The first board is made ``allowance`` seconds after the window's end, from the
    posts that have arrived before then. A post counts on the final boards of all
    windows that hold it, and on the first boards of those that were still open when
    it came: these are the later ones, so both are spans of window starts, and one
    pass over the posts serves both.
    """
    step = slide * 1_000_000
    pane_s = F.unix_seconds(pane_start(F.col("t.event_time"), slide))
    # The first window whose first board is made after the post's arrival.
    closed = F.unix_micros("t.arrival_time") - F.lit((length + allowance) * 1_000_000)
    open_ws = (F.floor(closed / F.lit(step)) + 1) * F.lit(slide)
    earliest = pane_s - F.lit(length - slide)
    timed = (scored.filter(F.col("event_time").isNotNull())
             .withColumn("times", F.struct("event_time", "arrival_time")))
    views = F.array(F.struct(F.lit(FINAL).alias("view"), earliest.alias("first_ws")),
                    F.struct(F.lit(FIRST).alias("view"), F.greatest(earliest, open_ws).alias("first_ws")))
    spans = (board_entries(timed, BOARDS, "times")
             .select("board", "label", "negative", "neutral", "positive", pane_s.alias("last_ws"), F.inline(views))
             .filter(F.col("first_ws") <= F.col("last_ws"))
             .groupBy(F.concat_ws(" ", "board", "view").alias("board"), "label", "first_ws", "last_ws").agg(*mood_sums()))
    top = top_k_of_spans(spans, k, length, slide, only_contenders=True)
    view = F.substring_index("board", " ", -1)
    ranks = (top.groupBy(F.substring_index("board", " ", 1).alias("board"), "window_start", "window_end", "label")
             .agg(F.max(F.when(view == FINAL, F.col("rank"))).alias("final"),
                  F.max(F.when(view == FIRST, F.col("rank"))).alias("first")))
    return (ranks.filter(F.col("final").isNotNull()).groupBy("board", "window_start", "window_end")
            .agg(F.count(F.lit(1)).cast("bigint").alias("labels"),
                 F.count_if(F.col("first").isNull()).cast("bigint").alias("missing"),
                 F.count_if(F.col("first") != F.col("final")).cast("bigint").alias("moved")))
