"""The corpus operators on small made-up tables, odd rows included, against plain Python."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetlens.llm import (decontaminate, html_text, language, line_dedup, mixing, quality, secrets, simhash, toxicity,
                           vector_dedup)
from fleetlens.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, h1 string, component_id string, size string"


def table(spark, rows):
    """Documents with columns that clash with names used inside the operators."""
    return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t), "x", "y", "z") for i, t, lang, s in rows], DOCS)


def prose(seed, n, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(n))


def roots(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (7, 6)]
    found = connected_components(spark.createDataFrame(links + [(None, 5)], "a long, b long")).collect()
    expected = roots({n for x in links for n in x}, links)
    assert {r.node: r.root for r in found} == {n: r for n, r in expected.items() if n != 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_of_whole_text():
    text = "One two\tTHREE four five six One two three four"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) % (1 << 64) == expected
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0
    assert simhash.fingerprint("ab C", 4) % (1 << 64) == xxhash.xxh64_intdigest(b"ab c", 42)


def test_fingerprints_link_like_all_pairs(spark):
    r = random.Random(3)
    fps = [r.getrandbits(64) for _ in range(150)]
    crowd = r.getrandbits(64)  # more near copies than a short list takes
    fps += [crowd ^ sum(1 << b for b in r.sample(range(12), r.randint(0, 4))) for _ in range(300)]
    fps += [f ^ sum(1 << b for b in r.sample(range(64), k)) for k, f in zip([1, 2, 3, 4, 5, 6] * 25, fps)]
    fps = sorted({f - (1 << 64) if f >> 63 else f for f in fps})
    links = [(a, b) for i, a in enumerate(fps) for b in fps[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    found = simhash.similar_fingerprints(spark.createDataFrame([(f,) for f in fps], "fp long")).collect()
    assert roots(fps, [(x.a, x.b) for x in found]) == roots(fps, links)


def test_near_duplicate_groups(spark):
    rows = [(1, prose(1, 300), "en", "a"), (2, prose(1, 300).upper(), "en", "a"), (3, prose(2, 300), None, None),
            (4, None, None, None), (5, "", "en", "a"), (5, "", "en", "a")]
    found = sorted((r.doc_id, r.component_id) for r in simhash.simhash_groups(table(spark, rows)).collect())
    assert found == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 4), (5, 4)]
    assert simhash.simhash_groups(table(spark, [])).count() == 0


def test_shared_lines_stay_in_the_last_document(spark):
    line, rare = "A line that very many of the documents have, long enough", "A line that only four of the documents have, long enough"
    rows = [(i, "\n".join([f"own {i}", f"  {line.upper() if i % 2 else line}\t", rare if i < 4 else "short", "", line]), "en", "a")
            for i in range(70)] + [(100, None, None, None), (101, "x\n" * 200 + line, "en", "a")]
    found = {r.doc_id: r for r in line_dedup.drop_shared_lines(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        kept = [x for x in (text or "").split("\n") if i == 101 or x.strip().lower() != line.lower()]
        assert (found[i].text, found[i].n_lines) == ("\n".join(kept), len((text or "").split("\n")))
        assert found[i].n_dropped == found[i].n_lines - len(kept)
    assert line_dedup.drop_shared_lines(table(spark, [])).count() == 0


def test_mix_reaches_targets_exactly(spark):
    rows = [(i, prose(i, 1 + i % 60), "en", ["a", "b", "c", None][min(i % 9, 3)]) for i in range(400)]
    rows += [(1000, prose(5, 4000), "en", "d"), (1001, None, None, "e"), (1002, "", None, "a")]
    docs = table(spark, rows)
    found = mixing.plan_mix(docs, shards=4).collect()
    assert len(found) == len(rows) and sum(r.size for r in found) == sum(len((t or "").split()) for _, t, _, _ in rows)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.51
        assert own[0].source_size == sum(r.size for r in own)
    assert all(r.taken <= 3 * r.size and r.taken == sum(c.words for c in r.copies) for r in found)
    total, weights = sum(r.size for r in found), {s: i % 3 + 1 for i, s in enumerate(["a", "b", "c", "d", "e", None])}
    open_ = {r.source: r.target / weights[r.source] for r in found if r.target < 3 * r.source_size}
    assert abs(sum({r.source: r.target for r in found}.values()) - total) < 1e-6 * total
    assert max(open_.values()) - min(open_.values()) < 1e-6 * total
    again = {r.doc_id: r.copies for r in mixing.plan_mix(docs.repartition(7), shards=4).collect()}
    assert again == {r.doc_id: r.copies for r in found}
    written = mixing.write_order(mixing.plan_mix(docs, shards=4))
    assert written.agg(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0] == sum(r.taken for r in found)
    assert mixing.plan_mix(table(spark, [])).count() == 0


def test_mix_takes_whole_documents(spark):
    rows = [(i, prose(i, 1 + i % 60), "en", "abc"[i % 3]) for i in range(300)] + [(1000, prose(5, 9000), "en", "a"), (1001, prose(6, 70000), "en", "d")]
    mix = mixing.plan_mix(table(spark, rows), shards=4, whole=True)
    found = mix.collect()
    for source in "abc":
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 0.5
        assert all(c.words == r.size for r in own for c in r.copies)
    alone = next(r for r in found if r.source == "d")
    assert 0 < alone.taken < alone.size / 2 and abs(alone.taken - alone.target) <= 0.5
    written = mixing.write_order(mix).collect()
    texts = {i: t for i, t, *_ in rows}
    assert all(r.n_chars == len(r.text) and (r.source == "d" or r.text == texts[r.doc_id]) for r in written)


def test_secrets_against_regular_expressions(spark):
    # All credentials are invented for this test.
    key = "0f" * 15
    opaque = "Zk3" * 10
    texts = [f'password = "hunter22" {key}', f"é\U0001f600 Token:{key} token=ab secret=hunter33", "secret:token:abcdefgh", "AKIA" + "A1" * 9,
             "AKIA123", None, "", f"plain {opaque} text", f"shared {'Qw4' * 10}", f"also {'Qw4' * 10}"]
    rows = [(i, t, "en", f"s{i}") for i, t in enumerate(texts)]
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(table(spark, rows + rows[:1])).collect()}
    for i, text in enumerate(texts):
        spans = []
        for order, (kind, pattern, group, least) in enumerate(secrets.KINDS):
            loose = {"access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}.get(kind, pattern)
            spans += [(m.start(), order, m.end(), kind, hashlib.sha256(m[group].encode()).hexdigest())
                      for m in re.finditer(loose, text or "") if len(m[group]) >= least]
        assert [(s.start, s.order, s.end, s.kind, s.hash) for s in found[i] if s.kind != "opaque"] == sorted(spans)
    assert [i for i in found if any(s.kind == "opaque" for s in found[i])] == [7]
    assert {s.owners for s in found[0] if s.kind == "hex"} == {2}


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar">{before}
{open}<h1>Head &amp; line</h1><p>First   long paragraph of the article, with <b>bold</b> words.<p>Short.
<div class="ad-slot">Buy now</div><p>a &lt; b,<br>next {long}</p>{close}{after}</body></html>"""


@pytest.mark.parametrize("tags", [("<article>", "</article>"), ("<div class='content'>", "</div>")])
def test_main_text_without_furniture(tags):
    before = "<header>Site</header><nav><ul><li><a href='/x'>Menu</a></ul></nav><div id=cookie-notice>We use cookies on this page</div>"
    after = ("<section class='comments'><p>A reader comment that is long enough to look like text</p></section><aside>More</aside>"
             "<form><p>Your name</p></form><footer>&copy; Site</footer>")
    page = PAGE.format(before=before, open=tags[0], close=tags[1], after=after, long="word " * 30)
    expected = ["Head & line", "First long paragraph of the article, with bold words.", "Short.", "a < b, next " + "word " * 29 + "word"]
    assert html_text.main_text(page).split("\n") == expected


def test_main_text_keeps_sections_of_any_length():
    sections = ["Long section. " + "word " * 400 + "end.", "A short one.", "Another section of a few words.", "The end"]
    body = "".join(f"<div><div><p>{x}</p></div></div>\n" for x in sections)
    menu = "".join(f"<div><a href='/{i}'>Menu item {i}</a></div>" for i in range(9))
    assert html_text.main_text(f"<body>{menu}<div>{body}</div>{menu}<div>Call us</div></body>").split("\n") == sections
    aside = "<aside><ul>" + "<li>Elsewhere</li>" * 9 + "</ul></aside>"
    assert html_text.main_text(f"<body>{body.replace('<div><div><p>Another', aside + '<div><div><p>Another')}</body>").split("\n") == sections


@pytest.mark.parametrize("tag", ["div", "article"])
def test_main_text_without_nested_articles_of_furniture(tag):
    # Post, teasers and reader comments are made up for this test.
    text = ["The post", "What the post says, " + "word " * 30 + "end.", "Short."]
    post = f"<{tag}><h1>{text[0]}</h1><p>{text[1]}</p><p>{text[2]}</p></{tag}>"
    teasers = "<aside>" + "<article><h3><a href='/x'>Other post</a></h3><p>What another post says in some words.</p></article>" * 4 + "</aside>"
    comments = "<ol class='comment-list'>" + "<li><article><p>A reader has an opinion on this post.</p></article></li>" * 4 + "</ol>"
    assert html_text.main_text(f"<body>{teasers}{post}{comments}</body>").split("\n") == text
    unclosed = teasers.replace("</aside>", "")
    assert html_text.main_text(f"<body><div>{unclosed}</div>{post}<div>{comments.replace('</ol>', '')}</div></body>").split("\n") == text
    assert html_text.main_text(f"<body><nav><ul><li>Menu{post}").split("\n") == text


def test_main_text_of_a_page_in_a_form():
    text = ["Head", "What the page says, " + "word " * 30 + "end.", "Short.", "Last section"]
    body = "".join(f"<div>{x}</div>" for x in text)
    search = "<div><label>Look for</label><input name=q><select><option>All</select><button>Go</button></div><p>Your name</p><input name=n>"
    page = f"<body><form id=form1><input type=hidden name=state value=x>{search}{body}<input type=submit value=Send></form></body>"
    assert html_text.main_text(page).split("\n") == text


def test_main_text_of_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<nav>only"), (4, "u", "plain text"), (5, "u", "<article><p>cut <b"),
            (6, "u", "<article>" + "<p>x</p>" * 20000)]
    found = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "", 2: "", 3: "", 4: "plain text", 5: "cut", 6: "\n".join(["x"] * 20000)}


def test_languages_of_held_out_texts(spark):
    alphabets = {"aa": "abcdefg", "bb": "efghijk", "cc": "жзикл"}
    rows = [(i, prose(i, 5 + i % 50, alphabets[k]), k, "s") for i, k in enumerate(list(alphabets) * 20)]
    profiles = language.learn_profiles(table(spark, rows[:30] + [(99, None, "aa", "s"), (98, "x", None, "s")]))
    odd = [(100, None, None, None), (101, "12 +", None, None), (102, "", None, None)]
    found = {r.doc_id: r for r in language.identify(table(spark, rows + odd), profiles).collect()}
    assert all(found[i].lang_pred == k and 0 <= found[i].score <= 1 for i, _, k, _ in rows)
    assert {found[i].lang_pred for i in (100, 101, 102)} == {"und"}


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = prose(1, 500)
    whole = language.gram_counts(text)
    monkeypatch.setattr(language, "CHUNK", 37)
    assert all((a == b).all() for a, b in zip(whole, language.gram_counts(text)))


def test_segments_are_all_maximal_ones():
    r = random.Random(1)

    def slow(scores, base=0):
        """Take the best segment, then look left and right of it."""
        best = max(((sum(scores[i:j]), -(j - i), -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        i = -best[2]
        j = i - best[1]
        return slow(scores[:i], base) + [(best[0], base + i, base + j - 1)] + slow(scores[j:], base + j)

    for _ in range(200):
        scores = [r.choice([-7, -3, -2, 2.5, 3.25, 5.125]) + r.random() / 100 for _ in range(12)]
        found = toxicity.segments(list(enumerate(scores)), -1.0)
        assert [(round(s, 6), a, b) for s, a, b in found] == [(round(s, 6), a, b) for s, a, b in slow(scores)]


def labelled(spark, make):
    return spark.createDataFrame([(i, *make(i), i % 4 == 0) for i in range(240)], "doc_id long, text string, n_chars long, label boolean").withColumn(
        "label", F.col("label").cast("int"))


def test_toxic_passages_of_held_out_texts(spark):
    def make(i):
        words = prose(i, 80).split()
        for k in range(5 * (i % 4 == 0)):
            words.insert(20 + 3 * k, ["vexor", "grumpfen", "zorkish"][(i + k) % 3])  # invented insults
        return " ".join(words), 1

    docs = labelled(spark, make)
    model = toxicity.fit_toxicity(docs.where("doc_id < 160"), label_col="label")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((found[i].score >= 0.3) == (i % 4 == 0) for i in range(240))
    start, end = found[200].passages[0]
    assert {"vexor", "grumpfen", "zorkish"} <= set(make(200)[0][start:end].split())
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score < 0.3 for r in toxicity.score_toxicity(odd, model).collect())


def test_quality_of_held_out_texts(spark):
    docs = labelled(spark, lambda i: (prose(i, 60) if i % 4 == 0 else prose(i, 60).replace(" ", "%%% "), None))
    model = quality.fit_quality(docs.where("doc_id < 160"), label_col="label", metadata=["n_chars"])
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model, metadata=["n_chars"]).collect()}
    assert all((found[i] >= 0.5) == (i % 4 == 0) for i in range(240))
    odd = spark.createDataFrame([(1, None, None), (2, "", 0)], "doc_id long, text string, n_chars long")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model, metadata=["n_chars"]).collect())
    kept = quality.keep_good(docs.withColumn("words", F.lit("clash")), model, metadata=["n_chars"])
    assert kept.count() == 60 and kept.columns == [*docs.columns, "words"]


def test_similar_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    r = np.random.default_rng(2)
    base = r.normal(size=(60, 24))
    near = np.concatenate([base, base[:40] + r.normal(size=(40, 24)) * 0.1, np.repeat(base[:1], 50, 0) + r.normal(size=(50, 24)) * 0.12, base[3:4] * 2])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(near)]
    odd = [(900, None), (901, [0.0] * 24), (902, [None] + [1.0] * 23), (903, [float("nan")] * 24), (904, [1.0, 2.0])]
    found = {x.vec_id: x for x in vector_dedup.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = near / np.linalg.norm(near, axis=1)[:, None]
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.95, 1)))]
    expected = roots(range(len(near)), links)
    assert sum(found[i].n_links for i in range(len(near))) >= 0.9 * 2 * len(links)
    assert np.mean([found[i].component_id == expected[i] for i in range(len(near))]) >= 0.9
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _ in odd)


def test_benchmark_items_in_long_and_short_texts(spark):
    items = [(i, prose(1000 + i, 15 + i).capitalize() + ". " + prose(2000 + i, 8) + ".") for i in range(40)]
    texts = {i: prose(i, 400) + " " + items[i][1].upper() + " " + prose(i + 50, 30 * i) for i in range(20)}
    texts |= {30: items[30][1], 31: prose(31, 500), 32: None, 33: "", 34: " ".join(items[34][1].split()[:9])}
    docs = table(spark, [(i, t, "en", "s") for i, t in texts.items()])
    given = spark.createDataFrame(items + [(90, None), (91, "...")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, given).collect())
    assert found == [(i, i) for i in range(20)] + [(30, 30)]
    assert decontaminate.find_benchmark_items(docs, given.limit(0)).count() == 0
