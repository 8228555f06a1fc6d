"""Subscription rules: keywords, followed accounts, location boxes, and sampling.

The provider used to match these; here they are Spark filters and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.records import RECORD_KEY
from postpulse.session import written

# Box sides are rounded up to a power of two degrees between these exponents.
BOX_LEVELS = (-2, 9)
MOST_SENT = 200_000  # phrases, some 20 MB, that are sent to all tasks

# ---------------------------------------------------------------- keywords


def normalized_keywords(keywords: DataFrame) -> DataFrame:
    """Distinct lower-case phrases with inner white space collapsed, and their words."""
    phrase = F.lower(F.regexp_replace(F.regexp_replace(F.col("keyword"), r"^\s+|\s+$", ""), r"\s+", " "))
    return (keywords.select(phrase.alias("phrase"))
            .filter(F.col("phrase").isNotNull() & (F.col("phrase") != ""))
            .distinct()
            .withColumn("words", F.split(F.col("phrase"), " ")))


def post_words(text: Column) -> Column:
    """Lower-cased pieces of a text cut at anything but letters, digits, '_', '#' and '@'."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}_#@]+"), lambda w: w != F.lit("")))


def phrase_rules(phrases: DataFrame) -> DataFrame:
    """Each phrase's words under its longest word, by which posts are looked up."""
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))
    return phrases.select(longest["word"].alias("anchor"), "phrase", F.col("words").alias("phrase_words"))


def has_words(words: Column, phrase_words: Column) -> Column:
    """Whether all of a phrase's words are among a post's words."""
    return F.size(F.array_except(phrase_words, words)) == 0


def keyword_matches(posts: DataFrame, phrases: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """Posts with text that match at least one phrase, with the sorted matching phrases.

    Posts meet a phrase at one of its words only, and the rest is checked in the
    row, so the work doesn't grow with the length of the phrase list. Up to
    ``most_sent`` phrases are sent to the posts; a longer list is joined with the
    posts' words (``long_list_matches``).
    """
    rules = phrase_rules(phrases)
    if rules.count() > most_sent:
        return long_list_matches(posts, rules)
    words = (posts.filter(F.col("text").isNotNull())
             .select(F.struct(*posts.columns).alias("post"), post_words(F.col("text")).alias("words"),
                     F.monotonically_increasing_id().alias("row")))
    hits = (words.select("*", F.explode("words").alias("anchor")).join(F.broadcast(rules), "anchor")
            .filter(has_words(F.col("words"), F.col("phrase_words")))
            .groupBy("row").agg(F.any_value("post").alias("post"), F.array_sort(F.collect_set("phrase")).alias("matched")))
    return hits.select("post.*", "matched")


def long_list_matches(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """``keyword_matches`` for a phrase list of any length.

    First only single words and record keys are shuffled, to find the phrases whose
    longest word a post has. These are then checked beside the post, so a text
    moves at most once, however many words it has.
    """
    posts = written(posts.filter(F.col("text").isNotNull()), "posts-with-text")
    anchors = posts.select(*RECORD_KEY, F.explode(post_words(F.col("text"))).alias("anchor"))
    candidates = (anchors.join(rules, "anchor").groupBy(*RECORD_KEY)
                  .agg(F.collect_set(F.struct("phrase", "phrase_words")).alias("candidates")))
    found = posts.join(candidates, RECORD_KEY).withColumn("words", post_words(F.col("text")))
    phrases = F.filter("candidates", lambda rule: has_words(F.col("words"), rule["phrase_words"]))
    matched = F.array_sort(F.transform(phrases, lambda rule: rule["phrase"]))
    return found.select(*posts.columns, matched.alias("matched")).filter(F.size("matched") > 0)


# ---------------------------------------------------------------- authors


def followed_ids(follows: DataFrame) -> DataFrame:
    return (follows.select(F.col("user_id").cast("bigint").alias("user_id"))
            .filter(F.col("user_id").isNotNull()).distinct())


def followed_posts(posts: DataFrame, follows: DataFrame) -> DataFrame:
    """Posts whose 64-bit author id is followed; a repeated id does not repeat posts."""
    return posts.join(followed_ids(follows), "user_id", "left_semi")


# ---------------------------------------------------------------- boxes


def valid_boxes(boxes: DataFrame) -> DataFrame:
    """Each box with the first failed check as ``reason`` and ``valid`` when none failed."""
    w, s, e, n = (F.col(c) for c in ("west", "south", "east", "north"))
    reason = (F.when(w.isNull() | s.isNull() | e.isNull() | n.isNull(), F.lit("null_corner"))
              .when((w < -180) | (w > 180) | (e < -180) | (e > 180), F.lit("longitude_range"))
              .when((s < -90) | (s > 90) | (n < -90) | (n > 90), F.lit("latitude_range"))
              .when(w >= e, F.lit("west_not_below_east"))
              .when(s >= n, F.lit("south_not_below_north")))
    return boxes.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def _cell(level: Column, x: Column, y: Column) -> Column:
    return F.concat_ws(" ", level, x, y)


def box_rules(boxes: DataFrame) -> DataFrame:
    """Valid boxes under the grid cells they touch.

    A box is filed in the grid whose cells are at least as large as the box, so it
    touches at most four, be it a street or the world.
    """
    good = valid_boxes(boxes).filter("valid")
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    level = F.least(F.greatest(F.ceil(F.log2(extent)), F.lit(BOX_LEVELS[0])), F.lit(BOX_LEVELS[1])).cast("int")

    def touched(low: str, high: str) -> Column:
        side = F.pow(F.lit(2.0), F.col("level"))
        return F.explode(F.sequence(F.floor(F.col(low) / side), F.floor(F.col(high) / side)))
    cells = (good.withColumn("level", level).withColumn("x", touched("west", "east"))
             .withColumn("y", touched("south", "north")))
    return cells.select(_cell(F.col("level"), F.col("x"), F.col("y")).alias("cell"),
                        F.struct("box_id", "west", "south", "east", "north").alias("box"))


def post_cells(lon: Column, lat: Column) -> Column:
    """The cell that holds a place in each of the grids."""
    levels = F.array(*[F.lit(level) for level in range(BOX_LEVELS[0], BOX_LEVELS[1] + 1)])
    return F.transform(levels, lambda n: _cell(n, F.floor(lon / F.pow(F.lit(2.0), n)), F.floor(lat / F.pow(F.lit(2.0), n))))


def inside(box: str = "box") -> Column:
    """Whether the row's (lon, lat) lies in its box, edges included."""
    return (F.col("lon").between(F.col(f"{box}.west"), F.col(f"{box}.east"))
            & F.col("lat").between(F.col(f"{box}.south"), F.col(f"{box}.north")))


def posts_in_boxes(posts: DataFrame, boxes: DataFrame) -> DataFrame:
    """Pairs of posts and valid boxes that contain the post, edges included.

    Posts and boxes meet in a grid cell; no other pairs are formed.
    """
    located = posts.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    pairs = (located.select("*", F.explode(post_cells(F.col("lon"), F.col("lat"))).alias("cell"))
             .join(box_rules(boxes), "cell").filter(inside()))
    return pairs.select(*posts.columns, "box.box_id")


def in_box(posts: DataFrame, west: float, south: float, east: float, north: float) -> DataFrame:
    """Posts inside one known box, edges included (a plain pushed-down filter)."""
    return posts.filter(F.col("lon").between(west, east) & F.col("lat").between(south, north))


# ---------------------------------------------------------------- subscription


def subscription_match(posts: DataFrame, phrases: DataFrame, follows: DataFrame,
                       boxes: DataFrame) -> DataFrame:
    """Posts matching any keyword, followed author or box, each once, with the rule kinds.

    The rules of all kinds form one table, looked up by a key: a word, an account or a
    grid cell. Posts are read once and meet their candidates in one join. With no rules
    at all every post matches with no kinds.
    """
    kinds = ["keyword", "author", "location"]
    no_words, no_box = F.lit(None).cast("array<string>"), F.lit(None).cast(
        "struct<box_id:int,west:double,south:double,east:double,north:double>")

    def rule(kind: int, key: Column, words: Column = no_words, box: Column = no_box) -> list[Column]:
        return [F.concat(F.lit(f"{kind} "), key).alias("key"), F.lit(kind).alias("kind"),
                words.alias("phrase_words"), box.cast("struct<box_id:int,west:double,south:double,east:double,north:double>").alias("box")]

    rules = (phrase_rules(phrases).select(*rule(0, F.col("anchor"), words=F.col("phrase_words")))
             .unionByName(followed_ids(follows).select(*rule(1, F.col("user_id").cast("string"))))
             .unionByName(box_rules(boxes).select(*rule(2, F.col("cell"), box=F.col("box")))))
    if rules.isEmpty():
        return posts.select(*RECORD_KEY, "post_id", F.array().cast("array<string>").alias("matched_by"))

    def keys(kind: int, values: Column, present: Column) -> Column:
        named = F.transform(values, lambda v: F.concat(F.lit(f"{kind} "), v.cast("string")))
        return F.when(present, named).otherwise(F.array().cast("array<string>"))
    found = (posts.select(*RECORD_KEY, "post_id", "user_id", "lon", "lat", "text", post_words(F.col("text")).alias("words"),
                          F.monotonically_increasing_id().alias("row"))
             .select(F.struct(*RECORD_KEY, "post_id").alias("post"), "row", "lon", "lat", "words", F.explode(F.concat(
                 keys(0, F.col("words"), F.col("text").isNotNull()),
                 keys(1, F.array("user_id"), F.col("user_id").isNotNull()),
                 keys(2, post_cells(F.col("lon"), F.col("lat")), F.col("lon").isNotNull() & F.col("lat").isNotNull())
             )).alias("key")))
    holds = (F.when(F.col("kind") == 0, has_words(F.col("words"), F.col("phrase_words")))
             .when(F.col("kind") == 2, inside()).otherwise(True))
    names = F.array(*[F.lit(k) for k in kinds])
    return (found.join(rules, "key").filter(holds)
            .groupBy("row").agg(F.any_value("post").alias("post"), F.array_sort(F.collect_set("kind")).alias("kinds"))
            .select("post.*", F.transform("kinds", lambda k: names[k]).alias("matched_by")))


# ---------------------------------------------------------------- sampling


def sample_decision(post_id: Column, fraction: float, seed: int = 0) -> Column:
    """Keep-or-drop as a fixed function of (seed, post_id).

    The first 32 bits of md5("seed:post_id") read as an unsigned number are
    uniform on [0, 2^32); a post is kept when that is below fraction * 2^32.
    """
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), post_id.cast("string"))), 1, 8), 16, 10)
    return h.cast("bigint") < F.lit(int(round(fraction * 4294967296)))


def sample_posts(posts: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """The deliveries of the sampled posts; all deliveries of a post share its fate."""
    return posts.filter(F.col("post_id").isNotNull() & sample_decision(F.col("post_id"), fraction, seed))
