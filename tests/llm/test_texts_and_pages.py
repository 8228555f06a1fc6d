"""Secrets, toxicity, mixing, page text and URL rules on small rows with known answers."""

import random

import pytest
from pyspark.sql import functions as F

from postpulse.llm.html import extracted, main_text
from postpulse.llm.mixing import mixed, repeated, targets, words
from postpulse.llm.secrets import default_ranks, find_secrets, is_random, secret_spans, vocabulary
from postpulse.llm.toxicity import fit_toxicity
from postpulse.llm.urls import judged, longest_match, trie

# All credentials below are made up for these tests.
RANDOM = "q7Xz9LmP2vKt8RwY4bNc6HdJ"


@pytest.fixture(scope="module")
def encoding():
    return vocabulary(default_ranks())


def test_known_forms(encoding):
    found = lambda text: [(k, text[a:b]) for k, a, b in find_secrets(text, encoding)]
    assert found('PassWord = "abcdefghijkl" token:short') == [("assign", 'PassWord = "abcdefghijkl')]
    assert found("password=token:abcdefghijklmnop") == []
    assert found("é AKIAABCDEFGHIJKLMN AKIASHORT") == [("access", "AKIAABCDEFGHIJKLMN")]
    assert found("token=0123456789abcdef") == [("assign", "token=0123456789abcdef"), ("hex", "0123456789abcdef")]
    assert found("") == []


def test_random_strings_are_told_from_digests_and_names(encoding):
    assert find_secrets(f"see {RANDOM} there", encoding) == [("random", 4, 4 + len(RANDOM))]
    for known in ("d41d8cd98f00b204e9800998ecf8427e".upper(), "123E4567-E89B-12D3-A456-426614174000",
                  "annual-report-2024-final-version", "internationalization-and-localization", "12345678901234567890"):
        assert not is_random(known, encoding), known


def test_random_letters_in_one_case_are_no_identifier(encoding):
    for made_up in ("qzkvwplmbtrhgdsyncjxfqwzkvpbtmrx", "QXZKV-WPLMB-TRHGD-SYNCJ", "xkqzp_wvbtm_2024_rhgdq_zjfkx"):
        assert find_secrets(f"see {made_up} there", encoding) == [("random", 4, 4 + len(made_up))], made_up
    for known in ("MAXIMUM_CONNECTION_TIMEOUT_SECONDS", "user-profile-settings-page", "part-00000-2024-01-02-x", "Internationalization-Guide"):
        assert not is_random(known, encoding), known


@pytest.mark.parametrize("before, after", [("", ""), ("static/images/uploads/documents/", ""), ("production_database_access_key=", ""),
                                           ("user-settings-page/", "/download/annual-report"), ("123e4567-e89b-12d3-a456-426614174000/", "")])
def test_random_keys_inside_longer_strings(encoding, before, after):
    rng = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=24)) for _ in range(1000)]  # made up for this test
    covered = 0
    for key in keys:
        spans = find_secrets(f"see {before}{key}{after} there", encoding)
        covered += any(a <= 4 + len(before) and b >= 4 + len(before) + len(key) for _, a, b in spans)
    assert covered > 950


def test_words_and_known_digests_inside_longer_strings_are_no_secrets(encoding):
    for known in ("static/images/uploads/documents/annual-report-2024-final", "src/main/java/org/example/ConnectionTimeoutHandler",
                  "users/settings/getElementsByClassName/documentation", "downloads/releases/D41D8CD98F00B204E9800998ECF8427E/documentation-and-examples",
                  "production_database_access_key=see_the_manual_of_your_server"):
        assert find_secrets(f"see {known} there", encoding) == [], known


def test_spans_of_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, f"{'long text ' * 50_000}{RANDOM}", 0), (3, RANDOM, 0)]
    got = secret_spans(spark.createDataFrame(rows, "doc_id long, text string, spans int"), default_ranks()).collect()
    assert sorted((r["doc_id"], len(r["spans"])) for r in got) == [(1, 0), (2, 0), (3, 1), (3, 1)]


def test_toxic_texts_are_found_in_unseen_documents(spark):
    draw = random.Random(4)
    syllables = ["ba", "lo", "mi", "tur", "ne", "sel", "ko", "ra"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 4)))
    rows, labels = [], []
    for i in range(600):
        text = [word() for _ in range(draw.randint(20, 120))]
        toxic = i % 4 == 0
        for _ in range(toxic * max(2, len(text) // 20)):
            text[draw.randrange(len(text))] = "grumpf" + word()  # a made-up insult with changing endings
        rows.append((i, " ".join(text), "x"))
        labels.append((i, int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    marked = spark.createDataFrame([*labels[:400], *labels[:5], (None, 1), (1, None)], "doc_id long, toxic int")
    model = fit_toxicity(documents, marked)
    score = {r["doc_id"]: r["score"] for r in documents.select("doc_id", model.score("text").alias("score")).collect()}
    assert sum((score[i] >= 0.5) == bool(toxic) for i, toxic in labels[400:]) >= 194
    odd = spark.createDataFrame([(None,), ("",), ("123 !!",), ("balo nemi turko " * 50_000,)], "text string")
    assert all(0 <= r[0] < 0.5 for r in odd.select(model.score("text")).collect())
    alone = [documents.filter(F.col("doc_id") == i).select(model.score("text")).first()[0] for i in (0, 1)]
    assert alone == [score[0], score[1]]  # whatever texts are scored beside it
    assert documents.limit(0).select(model.score("text")).count() == 0


def test_toxicity_without_labels_rejects_nothing(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = fit_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert documents.select(model.score("text")).first()[0] == 0


def test_targets_are_shared_by_weight_up_to_the_cap():
    assert targets([100, 100], [3, 1], 200) == [150, 50]
    assert targets([10, 100, 100], [3, 1, 1], 200) == [20, 90, 90]
    assert targets([10, 0], [1, 1], 15) == [15, 0]
    assert targets([], [], 0) == []


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), [None, "a", "b", "é", "hot", "hot", "hot"][i % 7], i) for i in range(1400)]
    rows += [(0, None, "a", 0), (1, "", None, 1), (None, "x y", "b", 2), (7, "x", "b", 3), (7, "x", "b", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, rate int").withColumn("size", words("text"))
    mix = mixed(documents)
    taken = F.sum(F.col("copies") * F.col("size")).alias("taken")
    sources = mix.groupBy("source").agg(taken, F.first("target").alias("target"), F.sum("size").alias("size")).collect()
    assert len(sources) == 5
    assert all(abs(r["taken"] - r["target"]) <= 0.01 * r["target"] and r["target"] <= 2 * r["size"] for r in sources)
    assert abs(sum(r["target"] for r in sources) - 1.5 * sum(r["size"] for r in sources)) < 1e-6
    assert sorted(mix.collect(), key=str) == sorted(mixed(documents.repartition(5)).collect(), key=str)
    assert repeated(mix).count() == mix.agg(F.sum("copies")).first()[0]
    assert mixed(documents.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies to make all of this work much better for you.</div>
<article><h1>Title &amp; more</h1><p>First <b>bold</b>
 text with a <a href="/x">link</a>.<br>Next line.<p>Second &lt;p&gt; part<form>Sign up <input name="q"></form>
<div id="comments"><p>A reader says that this is a very long and winding comment.</p></div></article>
<aside>Other stories</aside><footer>&copy; Site</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Title & more\n\nFirst bold text with a link. Next line.\n\nSecond <p> part"


@pytest.mark.parametrize("wrapper", ['class="content-sidebar-wrap"', 'class="layout has-sidebar"', 'id="page-with-nav"',
                                     'class="comments-open"'])
def test_article_in_an_element_named_after_its_surroundings(wrapper):
    text = "A long first part, with commas and more than a few words in it."
    around = '<div class="sidebar"><p>Other news of the day</p></div><div id="comments"><p>' + "A reader disagrees. " * 50 + "</p></div>"
    for tag in ("article", "main"):
        assert main_text(f"<body><div {wrapper}><{tag}><p>{text}</p><p>{text}</p></{tag}>{around}</div>") == f"{text}\n\n{text}"
    if "comments" not in wrapper:
        assert main_text(f"<body><div {wrapper}><div><p>{text}</p><p>{text}</p></div>{around}</div>") == f"{text}\n\n{text}"
        assert main_text(f"<body><div {wrapper}><p>{text}</p><p>{text}</p></div>{around}") == f"{text}\n\n{text}"


def test_odd_pages(spark):
    pages = {None: "", "": "", "just text": "just text", "<p>a<p>b": "a\n\nb", "<nav>x</nav>": "", "<p>1 < 2 &amp 3": "1 < 2 & 3",
             "<article><p>cut off <b": "cut off", "<div>" * 3000 + "deep": "deep", "<script>never closed": ""}
    frame = spark.createDataFrame([(p,) for p in pages], "html string")
    assert {r["html"]: r["text"] for r in frame.withColumn("text", extracted("html")).collect()} == pages


def test_longest_rule_wins():
    root = trie([("block", "net/"), ("allow", "example.net/en/"), ("block", "example.net/en/old"), ("allow", "a.example.net/")])
    verdict = lambda host, path: longest_match(root, host, path)[1]
    assert verdict("x.net", "/") == "block" and verdict("x.net", "") == "allow" and verdict("xnet", "/") == "allow"
    assert verdict("www.example.net", "/en/1") == "allow" and verdict("example.net", "/en") == "block"
    assert verdict("example.net", "/en/older/x") == "block" and verdict("a.example.net", "/en/old") == "allow"
    with pytest.raises(ValueError):
        trie([("maybe", "net/")])


def test_rules_of_one_folder_by_brute_force():
    rng = random.Random(3)
    name = lambda: "".join(rng.choices("ab", k=rng.randint(0, 6)))
    rules = {f"a.net/x/{name()}": rng.choice(("allow", "block")) for _ in range(40)}
    root = trie((verdict, rule) for rule, verdict in rules.items())
    for _ in range(500):
        url = f"a.net/x/{name()}" + rng.choice(("", "/", "/b"))
        fits = max((rule for rule in rules if url.startswith(rule)), key=len, default=None)
        assert longest_match(root, "a.net", url[5:]) == (fits, rules.get(fits, "allow"))


def test_urls_of_odd_rows(spark):
    urls = {None: ("", "", "allow"), "no scheme/x": ("", "", "allow"), "": ("", "", "allow"), "HTTP://A.NET/B?c#d": ("a.net", "/B", "block"),
            "http://é.net\n/x": ("é.net\n", "/x", "allow"), "a://b.net?x://y": ("b.net", "", "allow"), "x://net/#": ("net", "/", "block")}
    frame = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    got = {r["url"]: (r["host"], r["path"], r["verdict"]) for r in judged(frame, [("block", "net/")]).collect()}
    assert got == urls


@pytest.mark.parametrize("part", [
    '<h2 id="related-work">Kept words</h2>', '<h2 id="search">Kept words</h2>', '<p id="share-price">Kept words</p>',
    '<p>Some <em class="notice">Kept words</em> here</p>', '<section id="search"><p>Kept words</p></section>',
    '<div id="related-work"><p>Kept words</p></div>'])
def test_parts_of_an_article_stay_whatever_links_call_them(part):
    page = f"<html><body><article><p>{'A long story goes on. ' * 9}</p>{part}<p>{'It ends well. ' * 9}</p></article></body></html>"
    assert "Kept words" in main_text(page)


@pytest.mark.parametrize("part", [
    '<div class="ad">Buy now</div>', '<div id="cookie-notice"><p>Buy now</p></div>', '<ul class="social-share"><li>Buy now</li></ul>',
    '<section id="comments"><p>Buy now</p></section>', '<nav>Buy now</nav>'])
def test_parts_around_an_article_go_from_inside_it_too(part):
    page = f"<html><body><article><p>{'A long story goes on. ' * 9}</p>{part}<p>{'It ends well. ' * 9}</p></article></body></html>"
    assert "Buy now" not in main_text(page) and "ends well" in main_text(page)
