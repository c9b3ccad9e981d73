import hashlib
import random

from sluice.llm import html_text, url_rules, warc
from sluice.llm.queries import url_verdicts

PAGES = "page_id long, url string, html string"


def test_blocks_and_places():
    page = (
        "<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body>"
        "<nav><ul><li><a href=x>Home</a></nav><div class='ad box'>Buy</div><article><h1>A &amp; B</h1>"
        "<p>one <b>two\n three<br><p>four<!-- <p>no</p> --><div id=comments><p>first!</p></div><p>a < b</article><footer>&copy; x</footer>"
    )
    found = html_text.blocks(page)
    assert [t for p, t in found if p == "main"] == ["A & B", "one two three", "four", "a < b"]
    assert [t for p, t in found if p == "aside"] == ["Home", "Buy", "first!", "© x"]
    assert html_text.blocks(None) == html_text.blocks("") == []
    assert html_text.blocks("plain <p>text <div class='x") == [("open", "plain"), ("open", "text")]


def test_article_inside_a_form_or_named_wrapper():
    article = "<article><header class='entry-header'><h1>Title</h1></header><p>long enough text<div class=ad>Buy</div></article>"
    comments = "<div class='post comments'><article>a comment that is much longer than the article itself</article></div>"
    main = lambda page: [t for p, t in html_text.blocks(page) if p == "main"]
    for start, end in (
        ("<form id=page>", "</form>"),
        ("<div class='content no-sidebar'>", "</div>"),
        ("<div class=no-sidebar>", "</div>"),
        ("<div class='widget text'>", "</div>"),
        ("<main><h2></h2><div class='social box'>", "</div></main>"),
    ):
        for inner in (article, article.replace("article>", "main>")):
            page = f"<header>Site</header>{start}<nav>Home</nav>{inner}{comments}{end}<div>notice</div>"
            assert main(page) == ["Title", "long enough text"], page
            assert [t for p, t in html_text.blocks(page) if p == "open"] == ["notice"]
    assert main(f"<p>plain post</p>{comments}<div class=sidebar><article>teaser</article></div>") == []
    assert main(f"{article}<div class=sidebar><article>a teaser that is longer than the article</article></div>") == ["Title", "long enough text"]


def test_names_made_from_the_text_do_not_hide_it():
    kept = ["Related work", "Social impact", "The share price fell", "Login", "after"]
    page = (
        "<article><h2 id='related-work'>Related work</h2><h2 id=social-impact>Social impact</h2><svg/>"
        "<p class='share-price'>The share price fell<section id='login-flow'>Login</section><svg viewBox='0 0'><path/>no</svg>"
        "<title-card></title-card><style-guide>after</style-guide><p class=ad>Buy</p><div class='related-posts'>More</div></article>"
    )
    assert [t for p, t in html_text.blocks(page) if p == "main"] == kept
    assert html_text.blocks("<h2 id=related-work>Related") == [("open", "Related")]
    framed = "<form id=aspnet><nav>Home</nav><div class=sidebar>Links</div><h1>Title</h1><p>text</form>"
    assert [t for p, t in html_text.blocks(framed) if p == "open"] == ["Title", "text"]
    assert [t for p, t in html_text.blocks("<p>post</p>" + framed) if p == "open"] == ["post"]


def test_repeats_are_found_across_ranges(spark, monkeypatch):
    """The same texts as with one range, though a notice on all pages fills many ranges of the sorted array."""
    notice = "<div>this shop is closed for stocktaking</div><div>until the end of the week</div>"
    rows = [(i, f"http://h.example/{i}", (notice if i % 3 else "") + f"<p>page {i} has {i * i} words of its own</p>") for i in range(400)]
    monkeypatch.setattr(html_text, "RANGE", 40)
    texts = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert texts == {i: f"page {i} has {i * i} words of its own" for i in range(400)}


def test_repeated_runs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(html_text, "RANGE", 50)
    rng = random.Random(4)
    pages = [[" ".join(rng.choice("ab") for _ in range(rng.choice((1, 2, 3, 9)))) for _ in range(rng.randrange(1, 25))] for _ in range(60)]
    n = lambda blocks: sum(len(b.split()) for b in blocks)
    spans = lambda page: [(i, j) for i in range(len(page)) for j in range(i + 1, len(page) + 1) if n(page[i:j]) >= html_text.RUN]

    def shared(among):
        owners = {}
        for page in among:
            for i, j in spans(page):
                owners.setdefault(tuple(page[i:j]), set()).add(tuple(page))
        return [{k for i, j in spans(p) if len(owners.get(tuple(p[i:j]), ())) > 1 for k in range(i, j)} for p in pages]

    telling = [p for p, gone in zip(pages, shared(pages)) if n([p[k] for k in gone]) <= html_text.COPY * n(p)]
    assert 1 < len(telling) < len(pages)
    want = ["\n".join(b for k, b in enumerate(p) if k not in gone) for p, gone in zip(pages, shared(telling))]
    rows = [(i, "http://h.example/", "".join(f"<p>{b}" for b in page)) for i, page in enumerate(pages)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert [got[i] for i in range(len(pages))] == want
    assert 0 < sum(map(bool, want)) and want != ["\n".join(p) for p in pages]


def test_few_pages_of_a_large_host_share_a_notice(spark):
    notice = "<div>this shop is closed for stocktaking until the end of the week</div>"
    rows = [(i, f"http://h.example/{i}", (notice if i % 1000 == 7 else "") + f"<p>page {i} has {i * i} words of its own") for i in range(3000)]
    texts = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert texts == {i: f"page {i} has {i * i} words of its own" for i in range(3000)}


def test_host_boilerplate_goes_and_unique_text_stays(spark):
    line = "all rights are reserved by the owners of this small site"
    rows = [(i, f"http://h.example/{i}", f"<div>{line}</div><div>{i} is what only this page says</div>") for i in range(4)]
    rows += [(9, "http://other.example/", f"<p>{line}"), (10, None, None), (11, "x", ""), (11, "x", "")]
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "'z' as text", "1 as host", "2 as parts")
    got = sorted((r.page_id, r.text, r.n_chars) for r in html_text.main_text(pages).collect())
    own = [f"{i} is what only this page says" for i in range(4)]
    assert got == [(i, t, len(t)) for i, t in enumerate(own)] + [(9, line, len(line)), (10, "", 0), (11, "", 0), (11, "", 0)]
    assert html_text.main_text(pages.limit(0)).count() == 0


def test_copied_pages_and_quoted_passages_stay(spark):
    story = [f"<p>part {i} of the story tells in {i + 20} words what the others leave out" for i in range(9)]
    said = "we never saw a river rise as fast as this one did"
    notice = "<div>all rights are reserved by the owners of this small site</div>"
    bodies = ["".join(story), "".join(story)] + [f"<div>seen {i} times</div>" + "".join(story) for i in (5, 6, 7)]
    bodies += [f"<p>The first report says: {said}, and then stops.", f"<p>Another one tells that {said} in May."]
    bodies += [f"<p>A letter from the {w} bank<blockquote><p>{said}</blockquote>" for w in ("left", "right")] + [f"<p>{said}<p>So it began."]
    rows = [(i, f"http://h.example/{i}", (notice if i > 4 else "") + b) for i, b in enumerate(bodies)] + [(99, "http://h.example/99", notice)]
    texts = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert texts == {i: "\n".join(t for _, t in html_text.blocks(b)) for i, b in enumerate(bodies)} | {99: ""}


def test_longest_site_rule_decides_then_words(spark):
    rules = [url_rules.site_rule(*r) for r in [("allow", "org/"), ("block", "a.org/es/"), ("allow", "a.org/es/1")]]
    rules += [url_rules.word_rule("block", "casino")]
    want = {
        "http://A.org/x": ("org/", "allow"),
        "https://www.a.org/es/25": ("a.org/es/", "block"),
        "https://a.org/es/15?q": ("a.org/es/1", "allow"),
        "http://ba.org/es/9": ("org/", "allow"),
        "http://a.org": (None, "allow"),
        "http://best-Casino.com/": (None, "block"),
        "http://casinos.com/": (None, "allow"),
        "casino": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(want)], "page_id long, url string")
    pages = pages.selectExpr("*", "'t' as token", "'h' as host", "1 as rule")
    found = url_rules.judged(pages, url_rules.rule_table(spark, rules))
    assert {r.url: (r.rule, r.verdict) for r in found.collect()} == want
    assert url_rules.judged(pages.limit(0), url_rules.rule_table(spark, rules)).count() == 0
    assert {r.verdict for r in url_rules.judged(pages, url_rules.rule_table(spark, [])).collect()} == {"allow"}


def test_site_rules_of_the_page_report(spark, scratch_dir):
    want = {
        "http://example.org/en/2": ("org/", "allow"),
        "http://example.org/es/2": ("example.org/es/", "block"),
        "http://www.example.org/en/17": ("example.org/en/1", "block"),
        "http://a.com/fr/casino": ("com/fr/", "allow"),
        "http://a.com/de/": ("com/de/", "block"),
    }
    spark.createDataFrame(list(enumerate(want)), "page_id long, url string").write.parquet(f"{scratch_dir}/pages.parquet")
    found = url_verdicts(spark, scratch_dir).collect()
    assert [(r.rule, r.verdict) for r in sorted(found)] == list(want.values())


def test_archive_round_trip(spark, scratch_dir):
    rng = random.Random(2)
    body = lambda n: "".join(rng.choice("<p>é x\r\n") for _ in range(n))
    same = body(500)
    rows = [(i, f"http://x/{i}\r\nBad: 1", body(rng.randrange(3000))) for i in range(200)]
    rows += [(300, "u", same), (299, None, same), (301, "u", same), (302, "u", "short"), (303, "u", "short"), (304, None, None), (305, "", "")]
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "1 as id", "2 as size", "'q' as digest").repartition(3)
    for name, some in (("all", pages), ("few", pages.where("page_id > 303")), ("none", pages.limit(0))):
        warc.write(some, f"{scratch_dir}/{name}")
        back = warc.read(spark.read.format("binaryFile").load(f"{scratch_dir}/{name}")).collect()
        want = {r.page_id: (r.html or "").encode() for r in some.collect()}
        assert sorted(r.id for r in back) == sorted(want)
        for r in back:
            revisits = r.id in (300, 301)
            assert r.record_type == ("revisit" if revisits else "response") and r.refers_to == (299 if revisits else None)
            assert r.payload == (None if revisits else want[r.id])
            assert (r.payload_bytes, r.payload_digest) == (len(want[r.id]), hashlib.sha256(want[r.id]).hexdigest())
