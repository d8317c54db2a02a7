"""Corpus operators against brute force on small made-up rows, with nulls,
empty texts, repeated rows and extra columns among them."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tessera.llm import line_dedup, warc
from tessera.llm.decontamination import decontaminate
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.language_id import fit_language_model, identify_language
from tessera.llm.line_dedup import drop_boilerplate_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import BAND_VALUES, BANDS, THRESHOLD, near_duplicates
from tessera.llm.page_text import extract_text, shared_lines, text_blocks
from tessera.llm.repeated_passages import _passages, _shared_anchors, drop_repeated_passages
from tessera.llm.toxicity import score_toxicity


def _texts(seed=3):
    """Random words, with copies, near copies and passages moved between texts."""
    rng = random.Random(seed)
    words = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    base = [words(rng.choice([3, 30, 120])) for _ in range(40)]
    near = [w[:-1] + ["changed"] for w in base[:12]]
    mixed = [words(20) + rng.choice(base)[:25] + words(9) for _ in range(12)]
    return [" ".join(w) for w in [*base, *near, *mixed, *base[:5]]] + ["", None, "\n \t", "é", "x " * 3000]


def _with_clashing_names(df):
    """``df`` plus columns named like those that the operators compute."""
    names = ["salt", "words", "size", "node", "copies", "bucket", "items", "hit_id", "site", "target", "block", "kept",
             "score", "held", "page", "text_sha256", "class_id", "lang_pred", "features"]
    return df.select("*", *[F.lit("clash").alias(n) for n in names if n not in df.columns])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", "extra") for i, t in enumerate(_texts())]
    return _with_clashing_names(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string, digest string")).cache()


def _rows(docs):
    return [(r.doc_id, (r.text or "").split()) for r in docs.collect()]


def test_exact_duplicates_keep_the_greatest_id(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(r.text or "", []).append(r.doc_id)
    expect = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
              for t, g in groups.items() for i in g}
    assert {r.doc_id: tuple(r[1:]) for r in exact_duplicates(docs).collect()} == expect


def test_near_duplicates_equal_all_pairs(docs):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in _rows(docs)}
    links = {i: sum(1 for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
             for i in sets}
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: got[i].n_links for i in sets if sets[i]} == {i: n for i, n in links.items() if sets[i]}
    assert all(got[i].class_id == got[40 + i].class_id for i in range(12) if links[40 + i])


def test_bands_miss_no_pair_at_the_threshold():
    assert (1 - THRESHOLD**BAND_VALUES) ** BANDS < 1e-10


@pytest.mark.parametrize("crowd", [0, 2, 50_000])
def test_repeated_passages_equal_brute_force(docs, crowd):
    first = {}
    for i, w in sorted(_rows(docs)):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    got = {r.doc_id: r for r in drop_repeated_passages(docs, crowd=crowd).collect()}
    for i, w in _rows(docs):
        gone = {p for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for p in range(k, k + 13)}
        assert (got[i].n_removed, got[i].kept) == (len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))


def test_a_phrase_in_every_text_is_spread_over_many_groups(spark):
    rng = random.Random(1)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    phrase = words(12)  # too short to be a repeated passage
    texts = [f"{words(9)} {phrase} {words(9)}" for _ in range(300)]
    named = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    largest = {crowd: _passages(named, _shared_anchors(named, 13, 8, crowd), 13).groupBy("anchor").count().agg(
        F.max("count")).first()[0] for crowd in (100, 1000)}
    assert largest[1000] > 250 and largest[100] <= 100
    assert drop_repeated_passages(named, crowd=100).agg(F.sum("n_removed")).first()[0] == 0


def test_decontamination_equals_brute_force(spark, docs):
    texts = [w for _, w in _rows(docs)]
    items = [(1, " ".join(texts[4][:15])), (1, " ".join(texts[4][:15])), (2, " ".join(texts[0][:3]).upper()),
             (3, None), (4, "not in any text"), (None, " ".join(texts[5][:12]))]
    windows = {}
    for i, t in items:
        w = (t or "").lower().split()
        for k in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[k:k + 10]), set()).update([str(i)] if i else [])
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.doc_id: r for r in decontaminate(docs, benchmark).collect()}
    assert {r.doc_id: r for r in decontaminate(docs, benchmark, broadcast_rows=0).collect()} == found
    for i, w in _rows(docs):
        w = ["é"] if w == ["é"] else [x.lower() for x in w]
        hits = [(k, x) for x in windows for k in range(len(w) - len(x) + 1) if tuple(w[k:k + len(x)]) == x]
        assert found[i].n_hit == len({p for k, x in hits for p in range(k, k + len(x))})
        assert found[i].items == sorted({n for _, x in hits for n in windows[x]})


def test_mix_comes_near_its_targets_and_repeats(docs):
    rows = mix_sources(docs).collect()
    assert rows and sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs).collect()), key=str)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken <= 2 * r.size for r in own)


def test_boilerplate_lines_go_by_site(spark):
    rows = [(i, f"own {i}\nmenu\n\n", "a") for i in range(30)] + [(99, "menu", "b"), (100, None, None)]
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(
        _with_clashing_names(spark.createDataFrame(rows, "doc_id bigint, text string, source string")), "source").collect()}
    assert got[3] == "own 3\n\n" and got[99] == "menu" and got[100] == ""


@pytest.mark.parametrize("n_pages", [2, 9, 99, 100, 150])
def test_boilerplate_ratio_alone_decides_at_every_site_size(spark, n_pages):
    rows = [(i, f"own {i}\nmenu" + "\ntwice" * (i < 2), "a") for i in range(n_pages)]
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string"), "source").collect()}
    kept = "" if 2 > 0.02 * n_pages else "\ntwice"
    assert got == {i: f"own {i}" + kept * (i < 2) for i in range(n_pages)}


def test_copied_texts_are_not_boilerplate(spark):
    rows = [(0, "one\nmenu\ntwo", "a"), (1, "one\nmenu\ntwo", "a"), (2, "three\nmenu", "a"), (3, None, "a")]
    pages = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    expect = {0: ("one\ntwo", 1), 1: ("one\ntwo", 1), 2: ("three", 1), 3: ("", 0)}
    assert {r.doc_id: (r.text, r.n_removed) for r in drop_boilerplate_lines(pages, "source").collect()} == expect


def test_large_sites_are_joined_in_parts(spark, monkeypatch):
    rows = [(i, f"own {i}\nmenu {i % 3}", None if i % 2 else "a") for i in range(60)]
    pages = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    whole = sorted(map(tuple, drop_boilerplate_lines(pages, "source").collect()))
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", 0)
    monkeypatch.setattr(line_dedup, "SITE_SHARE", 7)
    assert sorted(map(tuple, drop_boilerplate_lines(pages, "source").collect())) == whole
    assert whole[3] == (3, 2, 1, "own 3")


@pytest.mark.parametrize("page", ["<a " + "x" * 10**6, "<a " * 3 * 10**5, "<div>" * 2 * 10**5, "<a \">\" " * 10**5, "<!" * 5 * 10**5,
                                  "<li><ul>" + "<div>" * 10**5 + "<li></li>" * 5 * 10**4, "<div>" * 10**5 + "</p>" * 10**5])
def test_malformed_pages_of_a_megabyte_take_seconds(page):
    began = time.process_time()
    blocks, kinds = text_blocks("<p>Start</p>" + page)
    assert blocks[0] == "Start" and len(blocks) == len(kinds) and time.process_time() - began < 20


def test_every_page_is_compared_with_its_nearest(spark):
    page = "<p>Site menu</p><article><p>Story {0}</p></article><p>Imprint</p>"
    rows = [(i, f"http://h.test/a/{i}", page.format(i % 2)) for i in range(5)] + [(9, "http://alone.test/", page)]
    got = {r.page_id: (r.text, r.n_site_lines) for r in extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {**{i: (f"Story {i % 2}", 2) for i in range(5)}, 9: ("Story {0}", None)}


def test_page_text_uses_markup_and_the_nearest_page(spark):
    page = "<p>Site menu</p><p>Text &amp; more {0}</p><aside>no</aside><script>var a='<p>';</script><p>Imprint</p>"
    rows = [(i, f"http://h.test/a/{i}", page.format(i)) for i in range(4)]
    rows += [(9, None, None), (10, "x", "<nav>n</nav><article><h1>T</h1><p>A  b<br>c<div class='ad'>buy</div></article><footer>f")]
    got = {r.page_id: r.text for r in extract_text(_with_clashing_names(
        spark.createDataFrame(rows, "page_id bigint, url string, html string"))).collect()}
    assert got == {**{i: f"Text & more {i}" for i in range(4)}, 9: "", 10: "T\nA b c"}


def test_pages_without_article_text_are_compared_with_any_page_of_the_host(spark):
    page = "<p>Site menu</p>{0}<p>Imprint</p>"
    parts = ["<article><p>Story</p></article>", "<p>About us</p>", "<script>'<article>'</script><!-- <main> --><p>Prices</p>",
             "<article><img src=a></article><p>Photo</p>", "<main><p>Jobs</p></main>"]
    # A host each, so that every partner is an article page.
    rows = [(2 * k + n, f"http://h{k}.test/a/{n}", page.format(part)) for k, part in enumerate(parts)
            for n, part in enumerate([part, parts[0]])]
    rows += [(None, "http://h1.test/b/1", page.format("<p>No id</p>")), (None, "http://h1.test/c/1", "<nav>Menu only</nav>")]
    got = sorted((-1 if r.page_id is None else r.page_id, r.text) for r in extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect())
    own = ["Story", "About us", "Prices", "Photo", "Jobs"]
    assert got == [(-1, ""), (-1, "No id")] + [(k, "Story" if k % 2 else own[k // 2]) for k in range(10)]


def test_shared_lines_follow_order():
    assert shared_lines(list("xaby"), list("abz")) == {1, 2} and shared_lines([], [1]) == set()


def test_archive_round_trip_and_header_filters(spark, scratch):
    pages = spark.createDataFrame([(1, "u1", "é" * 90000), (2, "u2", "é" * 90000), (3, "u\n3", None), (4, None, "")],
                                  "page_id bigint, url string, html string")
    pages = _with_clashing_names(pages)
    warc.register(spark)
    warc.page_records(pages).write.format("warc").mode("append").save(f"{scratch}/archive")
    read = spark.read.format("warc").load(f"{scratch}/archive")
    pairs = {r.record_id: (r.record_type, r.payload_length, r.refers_to) for r in read.where("record_type != 'warcinfo'").collect()}
    assert pairs == {"<urn:page:1>": ("response", 180000, None), "<urn:page:2>": ("revisit", 180000, "<urn:page:1>"),
                     "<urn:page:3>": ("response", 0, None), "<urn:page:4>": ("revisit", 0, "<urn:page:3>")}
    assert bytes(read.where("record_id = '<urn:page:1>'").first().payload).decode() == "é" * 90000


def _record(name):
    """A made-up record as a gzip member."""
    return warc.encode_record({"WARC-Type": "response", "WARC-Record-ID": name, "Content-Type": "application/http"},
                              b"HTTP/1.1 200 OK\r\n\r\n" + name.encode() * 50_000)


def test_archives_of_no_pages_and_of_object_stores(spark, scratch, monkeypatch):
    warc.register(spark)
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.page_records(none).write.format("warc").mode("append").save(f"{scratch}/no-pages")
    assert spark.read.format("warc").load(f"{scratch}/no-pages").count() == 0
    opened = []
    monkeypatch.setattr(warc, "pafs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=opened.append)))
    for scheme in ("s3a", "s3n", "s3", "hdfs"):
        warc.open_folder(f"{scheme}://store/pages")
    assert opened == ["s3://store/pages"] * 3 + ["hdfs://store/pages"]


def test_appending_keeps_other_archives_readable(spark, scratch):
    folder = Path(f"{scratch}/crawl")
    folder.mkdir()
    (folder / "crawl-1.warc.gz").write_bytes(_record("old"))
    warc.register(spark)
    pages = spark.createDataFrame([(1, "u", "x")], "page_id bigint, url string, html string")
    read = lambda: sorted(r.record_id for r in spark.read.format("warc").load(str(folder)).where("record_type = 'response'").collect())
    warc.page_records(pages).write.format("warc").mode("append").save(str(folder))
    assert read() == ["<urn:page:1>", "old"]
    (folder / f"{warc.WRITTEN}lost.warc.gz").write_bytes(_record("failed attempt"))
    assert read() == ["<urn:page:1>", "old"]


def test_archives_of_other_layouts_are_read_whole(tmp_path):
    plain = [gzip.decompress(_record(n)) for n in "abcd"]
    layouts = {"one-member.warc.gz": gzip.compress(b"".join(plain)), "plain.warc": b"".join(plain),
               "pairs.warc.gz": gzip.compress(plain[0] + plain[1]) + gzip.compress(plain[2] + plain[3]),
               "members.warc.gz": b"".join(map(_record, "abcd"))}
    for name, content in layouts.items():
        (tmp_path / name).write_bytes(content)
        for wanted in ("abcd", "bd", "a", ""):
            found = list(warc.scan_records(io.BytesIO(content), lambda h: h["WARC-Record-ID"] in [*wanted]))
            assert [(h["WARC-Record-ID"], b[19:]) for h, b in found] == [(n, n.encode() * 50_000) for n in wanted]
        with pytest.raises(ValueError):
            list(warc.scan_records(io.BytesIO(content[:-40]), lambda h: True))
    reader = warc.WarcReader(str(tmp_path))
    assert {Path(p.value).name for p in reader.partitions()} == set(layouts)
    (tmp_path / "crawl.warc.zst").write_bytes(b"")
    with pytest.raises(ValueError, match="crawl.warc.zst"):
        reader.partitions()


def test_language_and_toxicity_learn_from_few_labels(spark):
    rng = random.Random(5)
    # Made-up texts in two invented languages, some with insults.
    def text(i):
        words = [rng.choice(["blen", "tion", "ther"] if i % 2 else ["cuor", "aque", "iolla"]) for _ in range(40)]
        return " ".join(words + (["you", "stupid", "idiot"] if i % 5 == 0 else []))
    rows = [(i, text(i), "aa" if i % 2 else "bb", int(i % 5 == 0)) for i in range(200)] + [(900, None, None, None), (901, "12 !", None, None)]
    docs = _with_clashing_names(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int"))
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, fit_language_model(docs.where("doc_id < 100"))).collect()}
    assert all(found[i] == ("aa" if i % 2 else "bb") for i in range(100, 200)) and found[900] == found[901] == "und"
    scores = {r.doc_id: r.score for r in score_toxicity(docs, docs.where("doc_id < 100")).collect()}
    assert all((scores[i] > 0.5) == (i % 5 == 0) for i in range(100, 200)) and len(scores) == 202
    assert score_toxicity(docs, docs.where("doc_id < 2")).where("score BETWEEN 0 AND 1").count() == 202


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for result in (exact_duplicates(none), near_duplicates(none), drop_repeated_passages(none), mix_sources(none),
                   drop_boilerplate_lines(none, "source"), identify_language(none, fit_language_model(none.withColumn("lang", F.lit("x")))),
                   score_toxicity(none, none.withColumn("toxic", F.lit(1))), decontaminate(none, benchmark)):
        assert result.count() == 0
    assert decontaminate(docs, benchmark).where("contaminated").count() == 0


def test_repeated_rows_and_missing_ids_are_answered_row_by_row(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(1, text, "a"), (1, text, "a"), (None, text, None), (None, None, None), (2, "", "a"), (3, text + " end", None)]
    docs = _with_clashing_names(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    benchmark = spark.createDataFrame([(1, text)], "item_id bigint, text string")
    labelled = docs.withColumn("lang", F.lit("aa")).withColumn("toxic", F.lit(0))
    for result in (exact_duplicates(docs), near_duplicates(docs), drop_repeated_passages(docs), mix_sources(docs),
                   drop_boilerplate_lines(docs, "source"), decontaminate(docs, benchmark),
                   identify_language(docs, fit_language_model(labelled)), score_toxicity(docs, labelled)):
        assert sorted((r.doc_id or 0) for r in result.select("doc_id").collect()) == [0, 0, 1, 1, 2, 3]
