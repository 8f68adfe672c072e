"""Corpus operators on small rows, against direct versions of what they compute.

All texts here are made up for the tests, odd and damaged ones included.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arbora.llm import compression, contamination, extraction, language, lines, mixing, perplexity, quality, sharding, simhash
from arbora.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, score string, slot string"


def sentence(rng: random.Random, n: int, words: str = "ab") -> str:
    return " ".join(f"{words}{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, long, tied and repeated rows, with columns named like results."""
    rng = random.Random(1)
    base = sentence(rng, 300)
    texts = [None, "", " \n\t", "x", base, base, base.replace("ab", "AB", 3), base + " one more", sentence(rng, 20_000), "É è\nÉ è\nZ", "###\n###", base]
    rows = [(i, t, None if i % 5 == 0 else "l1", f"s{i % 2}", "old", "old") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_join_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_fingerprint_counts_every_shingle():
    text = b"A b c d e f a b c d"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(b"two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(b" ") == 0


@pytest.mark.parametrize("limits", [{}, {"group_values": 100, "pass_values": 500}])
def test_fingerprints_link_within_the_distance(spark, limits):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**63, 30, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for k in rng.integers(0, 7, 300)]
    prints = np.unique(centres[rng.integers(0, 30, 300)] ^ np.array(flips))
    frame = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    found = {r.node: r.root for r in connected_components(simhash.linked_fingerprints(frame, 4, **limits)).collect()}
    label = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    while (new := np.where(near, label, len(label)).min(1)).tolist() != label.tolist():
        label = new
    got = [found.get(int(x), int(x)) for x in prints.view(np.int64)]
    assert len(set(zip(got, label.tolist(), strict=True))) == len(set(got)) == len(set(label.tolist()))


def test_each_ball_value_is_made_once_however_many_passes():
    rng = np.random.default_rng(5)
    crowded = np.uint64(2**63) ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64))
    prints = np.unique(np.concatenate([crowded, rng.integers(0, 2**64, 200, dtype=np.uint64)]))
    lead, bits = 2**9, 10
    want = {(int(p ^ m), i) for i, p in enumerate(prints) for m in simhash._masks(64, 2) if int(p ^ m) >> 54 == lead}
    passes = list(simhash._passes(prints, lead, bits, 2, 3000))
    made = [pair for values, owners in passes for pair in zip(values.tolist(), owners.tolist(), strict=True)]
    assert len(passes) > 10 and max(len(values) for values, _ in passes) <= 3000
    assert len(made) == len(set(made)) and set(made) <= want
    shared = {v for v, n in Counter(v for v, _ in want).items() if n > 1}
    assert {pair for pair in want if pair[0] in shared} <= set(made)


def test_near_duplicates_of_odd_rows(odd, empty):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd).collect()}
    assert (found[1], found[2], found[5], found[11]) == (0, 0, 4, 4)
    kept = simhash.keep_one_of_each(odd)
    assert kept.columns == odd.columns and {0, 3, 4} <= {r.doc_id for r in kept.collect()} and not kept.where("doc_id in (1, 5, 11)").count()
    assert simhash.near_duplicates(empty).count() == 0


def test_languages_are_told_apart_and_odd_texts_rejected(spark, odd, empty):
    rng = random.Random(2)
    kinds = {"aa": ["bata", "lomo", "sadi", "neku"], "bb": ["chrz", "wytr", "spk", "drvo"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=2)) for _ in range(40)), k) for i in range(240) for k in kinds]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(frame.where("doc_id < 160"))
    named = language.identify_languages(frame.where("doc_id >= 160"), model)
    assert named.where("lang = lang_pred and accepted").count() >= 0.98 * named.count()
    found = {r.doc_id: r for r in language.identify_languages(odd, model).collect()}
    assert all((found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0.0, False) for i in (0, 1, 2, 10))
    assert language.identify_languages(odd, language.learn_languages(empty)).where("accepted").count() == 0


def test_mixed_texts_are_accepted_and_unlearned_languages_are_not(spark):
    rng = random.Random(12)
    kinds = {"aa": ["bata", "lomo", "sadi", "neku"], "bb": ["chrz", "wytr", "spk", "drvo"], "cc": ["éàu", "ôix", "çèt", "œuî"], "dd": ["ough", "thwi", "ness", "ying"]}
    unlearned = ["вода", "земл", "небо", "jjaa", "yyöö", "kkuu"]
    text = lambda parts, n: " ".join("".join(rng.choices(parts, k=2)) for _ in range(n))
    rows = [(text(parts, 60), k) for _ in range(150) for k, parts in kinds.items()]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    mixed = [(" ".join(text(parts, 80) for parts in kinds.values()), "mixed") for _ in range(20)]
    found = language.identify_languages(spark.createDataFrame(mixed + [(text(unlearned, n), "other") for n in range(40, 400, 9)], "text string, lang string"), model)
    assert {(r.lang, r.accepted) for r in found.collect()} == {("mixed", True), ("other", False)}


def test_contained_items_are_found_exactly(spark, odd, empty):
    rng = random.Random(3)
    items = [(i, sentence(rng, n)) for i, n in enumerate([3, 5, 9, 30, 60, 200])] + [(90, None), (91, " ")]
    texts = [f"{sentence(rng, 900)} {t}\n{sentence(rng, 5000)}" for _, t in items[:6]]
    partly = items[4][1].split()
    texts += [" ".join(partly[:52]), " ".join(partly[:40]), None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_contained_items(documents, bench).collect()}
    assert found == {(i, i) for i in range(6)} | {(6, 4)}
    assert {r.doc_id for r in contamination.remove_contaminated(documents, bench).collect()} == {7, 8, 9}
    assert contamination.remove_contaminated(odd, bench).count() == odd.count()
    assert contamination.find_contained_items(odd, empty.selectExpr("doc_id item_id", "text")).count() == 0


def test_shards_are_even_gapless_and_repeatable(odd, empty):
    found = sharding.shuffle_into_shards(odd, shards=5)
    rows = found.orderBy("shard", "slot").collect()
    held = [[r.slot for r in rows if r.shard == s] for s in range(5)]
    assert all(slots == list(range(len(slots))) for slots in held) and {len(h) for h in held} == {2, 3}
    assert [r.doc_id for r in rows] == [r.doc_id for r in sharding.shuffle_into_shards(odd.repartition(3), shards=5).orderBy("shard", "slot").collect()]
    assert sharding.shuffle_into_shards(empty).count() == 0


def test_mix_passes_shortages_to_siblings_first(spark, odd, empty):
    held = {("a", "x"): 10, ("a", "y"): 300, ("b", "x"): 400, ("b", "y"): 400}
    rows = [(i, *leaf) for leaf, n in held.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, top string, low string")
    levels = {"top": F.col("top"), "low": F.col("low")}
    mixed = mixing.mix(frame, levels, tokens=F.lit(1), share=400 / len(rows), max_epochs=2, weights={("b",): 3.0})
    got = {(r["top"], r["low"]): r["count"] for r in mixed.groupBy("top", "low").count().collect()}
    assert got == {("a", "x"): 20, ("a", "y"): 80, ("b", "x"): 150, ("b", "y"): 150}
    assert mixing.mix(frame, levels, tokens=F.lit(1), max_epochs=1).count() == len(rows)
    assert mixing.mix(odd, mixing.source_tree()).columns == [*odd.columns, "epoch"]
    assert mixing.mix(empty, mixing.source_tree()).count() == 0


def test_site_template_goes_and_article_stays(spark):
    page = "<html><head><title>t</title></head><body><div><b>Our site</b></div>{}<div>only here {}</div><p>par &amp;\n a<br>b<p>same</body>"
    rows = [(i, "http://Host.example/a", page.format("<nav>menu</nav>" * (i % 2), i)) for i in range(8)]
    marked = "<body><ul><li>x</ul><article><header><h1>T</h1></header><p>one<aside>no</aside><div class='comments'>no</div><form>no</form></article>foot"
    rows += [(20, None, marked), (21, "http://other.example", None), (22, "bad", "plain < text"), (23, "http://other.example", "")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extraction.extract_main_text(frame).collect()}
    assert all(found[i] == f"only here {i}\npar & a b\nsame" for i in range(8))
    assert (found[20], found[21], found[22], found[23]) == ("T\none", "", "plain < text", "")


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><div>Our site</div><article><div><p>{}</div></article></body>"
    rows = [(i, f"http://host.example/{i}", page.format("much stored" if i < 12 else f"page {i}")) for i in range(20)]
    found = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "much stored" if i < 12 else f"page {i}" for i in range(20)}
    plain = [(i, url, html.replace("article>", "section>")) for i, url, html in rows]
    found = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(plain, "page_id long, url string, html string")).collect()}
    assert found == {i: "much stored" if i < 12 else f"page {i}" for i in range(20)}


def test_articles_keep_what_only_sounds_like_a_menu(spark):
    article = (
        '<article><p class="share-price">up <em class="social">friends</em></p><section id="social-impact">impact</section>'
        '<p>a <math><mi>x</mi></math></p><div class="comments">reader</div><div class="ad">buy</div></article>'
    )
    near = "<article><div><p>one story in many places</p></div></article><div>visit {}</div>"
    rows = [(i, "http://a.example/", near.format(i) if i < 12 else f"<article><p>page {i}</p></article>") for i in range(20)] + [(30, "http://b.example/", article)]
    found = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[30] == "up friends\nimpact\na x"
    assert found == {30: found[30]} | {i: "one story in many places" if i < 12 else f"page {i}" for i in range(20)}


def test_similar_lines_match_a_direct_search(spark, odd, empty):
    rng = random.Random(5)
    pool = [sentence(rng, n).split() for n in (1, 4, 5, 12, 60, 400) for _ in range(8)]
    texts = []
    for _ in range(60):
        own = []
        for line in rng.choices(pool, k=4):
            line = list(line)
            for _ in range(rng.randrange(1 + len(line) // 6)):
                line[rng.randrange(len(line))] = f"new{rng.randrange(10**6)}"
            own.append(" ".join(line))
        texts.append("\n".join([*own, ""]))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    earlier, want = [], set()
    for doc, text in enumerate(texts):
        for number, line in enumerate(text.split("\n")):
            if words := set(line.split()):
                if any(len(words & e) >= 0.8 * len(words | e) - 1e-9 for e in earlier):
                    want.add((doc, number))
                earlier.append(words)
    assert {tuple(r) for r in lines.similar_lines(frame).collect()} == want
    cleaned = {r.doc_id: r for r in lines.remove_similar_lines(odd).collect()}
    assert cleaned[0].text is None and cleaned[9].text == "É è\nZ" and cleaned[5].text == ""
    assert lines.remove_similar_lines(empty).count() == 0


def test_long_search_finds_later_candidates_by_few_words(spark, monkeypatch):
    words = [f"w{i}" for i in range(400)]
    near = [f"x{i}" for i in range(47)] + words[47:]  # just too different from all words, yet not by its signature
    texts = [" ".join(near), " ".join([*words[:395], *"vwxyz"]), " ".join(words), "\n".join([" ".join(near[:47] + words[:47])] * 20)]
    monkeypatch.setattr(lines, "TRIED", 1)
    searched, plain = [], lines._blocks
    monkeypatch.setattr(lines, "_blocks", lambda unsettled: (searched.append(b) or b for b in plain(unsettled)))
    found = lines.similar_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {tuple(r) for r in found if r.doc < 3} == {(2, 0)}
    keys, some = searched[0]
    assert len(set(keys)) < 3 and len(set(some)) < 90
    rarity = np.ones(lines.COUNTERS, np.uint8)
    held = [row.tolist() for row, *_ in lines._lines(pa.array(["one two\nthree", "four"]), rarity, np.unique(next(lines._lines(pa.array(["four"]), rarity))[3] & lines._WORD))]
    assert held == [[1]]


def test_one_of_repeated_rows_keeps_its_lines(spark, odd):
    base = {r.text for r in odd.where("doc_id = 4").collect()}
    assert sorted(r.text for r in lines.remove_similar_lines(odd).where("doc_id = 4").collect()) == ["", *base]
    rows = [(1, "a b c\n\nd e f"), (1, "a b c\n\nd e f"), (1, "g h i\nj k l\na b c"), (1, None), (2, "j k l\nm n o"), (None, "a b c"), (None, "a b c")]
    found = lines.remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in found if r.doc_id is None) == ["a b c"] * 2 and [r.text for r in found if r.doc_id == 2] == ["m n o"]
    texts = [r.text for r in found if r.doc_id == 1]
    assert len(texts) == 4 and None in texts and "" in texts
    assert sorted("\n".join(filter(None, texts)).split()) == sorted("abcdefghijkl")
    assert all(len(r.removed) == 2 for r in found if r.text == "")


def test_packed_ids_come_back(spark, odd, empty, tmp_path):
    rng = np.random.default_rng(6)
    for ids in (rng.integers(0, 50_000, 5000), rng.integers(0, 2**32, 700), np.r_[np.zeros(600), 2**32 - 1], np.zeros(0)):
        ids = ids.astype(np.uint32)
        segment = compression.pack(ids)
        assert (compression.unpack(segment) == ids).all() and (compression.unpack(segment, 100, 1300) == ids[100:1300]).all()
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    encoder = compression.Encoder(content)
    plain = Tokenizer.from_str(content)  # with its own defaults
    texts = [None, "", " a", "a  b   c", "x\n y \n\tz ", "it's <|endoftext|> 12 é!? ", "  q\u3000 r", "<|endoftext|>", *(r.text for r in odd.collect())]
    want = [[*plain.encode(t or "", add_special_tokens=False).ids, 7] for t in texts]
    for _ in range(2):  # the second time from memory
        ids, sizes = encoder.encode(pa.array(texts), 7)
        assert ids.tolist() == [i for own in want for i in own] and sizes.tolist() == list(map(len, want))
    compression.write_packed(odd, str(tmp_path / "ids"), content)
    found = compression.read_packed(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert len(found) == odd.count() and [r.doc_id for r in found] == sorted(r.doc_id for r in found)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    compression.write_packed(empty, str(tmp_path / "none"), content)
    assert compression.read_packed(spark, str(tmp_path / "none")).count() == 0


def test_statistics_and_outliers(spark, odd, empty):
    measured = {r.doc_id: r for r in quality.measure(odd).collect()}
    assert tuple(measured[9][c] for c in quality.STATISTICS) == (5, 5, 0, 1, 0)
    assert tuple(measured[0][c] for c in quality.STATISTICS) == (0, 0, 0, 0, 0)
    rng = random.Random(7)
    texts = [sentence(rng, rng.randrange(50, 400)) for _ in range(150)] + [" ".join(f"{w} ##$$%%" for w in sentence(rng, 90).split())] * 8
    repeated = "a b c d e f " * 40
    rows = [(i, t, "l1", "s1") for i, t in enumerate([*texts, repeated, "few words"])]
    judged = quality.reject_outliers(quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")), ["lang", "source"])
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(150, 160))
    assert {r.doc_id for r in judged.where("base_failed").collect()} == {158, 159}
    assert quality.reject_outliers(quality.measure(empty), ["lang", "source"]).count() == 0


def test_texts_with_many_symbols_are_outliers(spark):
    rng = random.Random(11)
    texts = [sentence(rng, rng.randrange(50, 400)) for _ in range(150)] + [sentence(rng, 200).replace(" ", " | ", 100) for _ in range(8)]
    frame = spark.createDataFrame([(i, t, "l1", "s1") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.reject_outliers(quality.measure(frame), ["lang", "source"]).where("not kept").collect()} == set(range(150, 158))


def test_small_sources_are_judged_with_their_language(spark):
    rng = random.Random(13)
    texts = [(sentence(rng, rng.randrange(50, 400)), "s1") for _ in range(150)] + [(sentence(rng, rng.randrange(50, 400)), "s2") for _ in range(5)]
    texts += [(" ".join(f"{w} ##$$%%" for w in sentence(rng, 90).split()), "s2")]
    frame = spark.createDataFrame([(i, t, "l1", s) for i, (t, s) in enumerate(texts)], "doc_id long, text string, lang string, source string")
    judged = quality.reject_outliers(quality.measure(frame), ["lang", "source"])
    assert judged.count() == 156 and [r.doc_id for r in judged.where("not kept").collect()] == [155]


def test_scores_follow_the_training_texts(spark, odd, empty):
    rng = random.Random(8)
    common = [f"w{chr(97 + i)}{chr(98 + i)}" for i in range(20)]
    rows = [(i, " ".join(rng.choices(common, k=80))) for i in range(60)] + [(100, " ".join("".join(rng.choices("qzxj", k=5)) for _ in range(80)))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in perplexity.score_texts(frame, F.col("doc_id") < 50).collect()}
    assert found[55].n_known == found[55].n_tokens == 81 and found[55].train_tokens == 50 * 81
    assert found[55].score > found[100].score and found[55].score > found[55].base_score - 10 and found[100].n_known == 1
    scored = perplexity.score_texts(odd, F.col("doc_id") % 2 == 0).collect()
    assert len(scored) == odd.count() and all(r.score < 0 for r in scored)
    assert perplexity.score_texts(empty, F.lit(True)).count() == 0


def test_endless_words_leave_other_scores_alone(spark):
    rng = random.Random(10)
    rows = [(i, sentence(rng, 60)) for i in range(60)]
    endless = [(-2, "a few words " + "qz7/" * 1250), (-1, "kx9+" * 100_000)]
    score = lambda held: {r.doc_id: r.score for r in perplexity.score_texts(spark.createDataFrame(held, "doc_id long, text string").coalesce(1), F.col("doc_id").between(0, 39)).collect()}
    alone, found = score(rows), score(endless + rows)
    assert all(found[i] == pytest.approx(alone[i], rel=1e-6) for i in alone)
    assert -1e7 < found[-1] < 20 * found[-2] < -20_000


def test_cell_probabilities_sum_to_one():
    rng = np.random.default_rng(9)
    cells = np.unique(rng.integers(0, perplexity.CELLS, 3000))
    chance = perplexity.fit_cells(cells, rng.integers(1, 200, len(cells))).reshape(-1, perplexity.SYMBOLS)
    assert np.allclose(chance.sum(1), 1, atol=1e-3) and (chance > 0).all()
