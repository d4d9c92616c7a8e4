"""Corpus operators on small tables that the tests build. Texts, names and credentials are made up."""

import hashlib
import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import boilerplate_lines, credentials, decontamination, language_id, mixing, near_duplicates, personal_data, revisits, search, toxicity
from barlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, score double, component string, token string"


def documents(spark, texts, source="s", lang="en"):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, 0.5, "c", "t") for i, t in enumerate(texts)], SCHEMA)


def words(start, n):
    return [f"w{start + k}" for k in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and blank texts, a repeated row and a null id."""
    rows = [(0, None), (1, ""), (2, " \n "), (3, "One. Two."), (3, "One. Two."), (None, "Three"), (4, "a" * 200_000)]
    return spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], SCHEMA)


def shingles(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", text.translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()


def test_near_duplicates_equal_brute_force(spark):
    base = words(0, 60)
    texts = [" ".join(base)] * 3 + [" ".join(words(k * 100, 30)) for k in range(1, 6)]
    for k in range(25):  # copies with more and more words changed, some beyond the limit
        changed = base.copy()
        for at in range(k % 9):
            changed[(at * 7 + k) % 60] = f"x{k}"
        texts.append(" ".join(changed))
    texts += ["a b", "A b", "a b c", "É é", "é é", None, ""]
    sets, parent = [shingles(t or "", 2) for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            old, new = max(parent[i], parent[j]), min(parent[i], parent[j])
            parent = [new if p == old else p for p in parent]
    found = near_duplicates.near_duplicates(documents(spark, texts), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), parent[i], parent[i] == i) for i in range(len(texts))
    }


def test_near_duplicates_of_odd_rows(spark, odd):
    found = near_duplicates.near_duplicates(odd).collect()
    assert len(found) == 7 and all(r.kept for r in found)
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_shortage_goes_to_siblings_before_ancestors(spark):
    docs = documents(spark, ["w " * 10] * 4, "small").union(documents(spark, ["w " * 10] * 40, "large")).union(documents(spark, ["w " * 10] * 40, "far", "de"))
    docs = docs.withColumn("doc_id", F.monotonically_increasing_id())
    levels = {"language": F.col("lang"), "source": F.col("source")}
    drawn = mixing.mix_sources(docs, levels, {("en", "small"): 9.0}, max_epochs=2)
    tokens = {r.source: r.t for r in drawn.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("t")).collect()}
    # 840 tokens: 420 for each language; the small source gives two epochs, 80, and its sibling the rest.
    assert tokens == {"small": 80, "large": 340, "far": 420}
    again = mixing.mix_sources(docs, levels, {("en", "small"): 9.0}, max_epochs=2)
    assert sorted(map(tuple, drawn.collect())) == sorted(map(tuple, again.collect()))


def test_sources_without_weight_give_their_share_to_others(spark):
    docs = documents(spark, ["w " * 10] * 40, "a").union(documents(spark, ["w " * 10] * 40, "b")).union(documents(spark, ["w " * 10] * 2, "c", "de"))
    docs = docs.withColumn("doc_id", F.monotonically_increasing_id())
    levels = {"language": F.col("lang"), "source": F.col("source")}
    drawn = mixing.mix_sources(docs, levels, {("en", "b"): 0.0}, max_epochs=3)
    tokens = {r.source: r.t for r in drawn.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("t")).collect()}
    # 820 tokens, 410 for each language. German gives at most 60, and the rest can only come from the source with weight.
    assert tokens == {"a": 760, "c": 60}
    german = mixing.mix_sources(docs, levels, {("en", "a"): 0.0, ("en", "b"): 0.0}, max_epochs=3)
    assert {(r.source, r.copies) for r in german.collect()} == {("c", 3)}


def test_whole_rows_are_drawn_as_often_as_their_numbers(spark, odd):
    rows = odd.withColumns({"copies": F.lit("x"), "n_tokens": F.lit(None)})
    drawn = mixing.mix_sources(rows, {"source": F.col("source")}, {}, whole_rows=True)
    assert drawn.columns == [*odd.columns, "n_tokens", "copies"]
    assert sorted((str(r.doc_id), len(r.text), r.n_tokens, r.copies) for r in drawn.where("n_tokens > 0").collect()) == [("3", 9, 2, 1), ("3", 9, 2, 1), ("4", 200_000, 1, 1), ("None", 5, 1, 1)]


def test_mixing_odd_rows(spark, odd):
    drawn = mixing.mix_sources(odd, {"source": F.col("source")}, {})
    assert {r.copies for r in drawn.collect()} == {1}
    assert mixing.mix_sources(odd.limit(0), {"source": F.col("source")}, {}).count() == 0


def test_frame_lines_go_and_copies_stay(spark):
    pages = [f"Menu\nstory {k}\n\nend {k}" for k in range(20)] + ["whole page\ncopied"] * 20 + ["Menu", None]
    cleaned = boilerplate_lines.drop_boilerplate(documents(spark, pages), F.col("source")).orderBy("doc_id").collect()
    assert [r.text for r in cleaned] == [f"story {k}\n\nend {k}" for k in range(20)] + ["whole page\ncopied"] * 20 + ["Menu", None]
    assert sum(r.n_dropped_lines for r in cleaned) == 20


def test_rarer_frame_lines_and_copied_passages_go(spark):
    passage = " ".join(words(0, 60))
    pages = [f"story {k}" + "\nRead more" * (k < 7) + f"\n{passage}" * (10 <= k < 15) + "\nseldom" * (k < 4) for k in range(100)]
    cleaned = [r.text for r in boilerplate_lines.drop_boilerplate(documents(spark, pages), F.col("source")).orderBy("doc_id").collect()]
    assert sum("Read more" in t for t in cleaned) == 0 and sum("seldom" in t for t in cleaned) == 4
    assert sum(passage in t for t in cleaned) == 1 and all(f"story {k}" in t for k, t in enumerate(cleaned))


def test_boilerplate_of_odd_rows(spark, odd):
    assert boilerplate_lines.drop_boilerplate(odd, F.col("source")).drop("n_dropped_lines").exceptAll(odd).count() == 0


PLAIN_PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_equals_plain_scans(spark, odd):
    texts = [
        "é𝄞 a.b@c.de, x@y z@w@v.org 1.2.3.4.5.6.7.8 999.1.1.1 007.0.0.1", "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (499) 555-6503. +12",
        "a@b.c%d@e.f 1.2.3.4@5.6 " + "9" * 30, "@@..++ 1", None, "",
    ]
    found = personal_data.summarise_personal_data(personal_data.find_personal_data(documents(spark, texts))).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, (form, ok) in PLAIN_PERSONAL.items() for m in re.finditer(form, text) if ok(m[0])]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
    assert personal_data.find_personal_data(odd).count() == 7


def test_texts_with_very_many_findings(spark):
    # Made-up addresses and secrets.
    n = 100_000
    texts = [" ".join(f"10.{k % 250}.{k // 250 % 250}.7 x" for k in range(n)), " ".join(f"token=abc{k:07d} x" for k in range(n))]
    found = personal_data.summarise_personal_data(personal_data.find_personal_data(documents(spark, texts))).where("doc_id = 0").first()
    spans = [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9.]+", texts[0])]
    assert found.n_ip == n and found.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert credentials.summarise_secrets(credentials.find_secrets(documents(spark, texts))).where("doc_id = 1").first().n_assign == n


def test_context_gives_unknown_identifiers_away(spark):
    texts = [f"contact user{k}@mail.org today" for k in range(40)] + ["contact jo(at)mail-7 today", "room 12 is free"]
    found = personal_data.find_personal_data(documents(spark, texts)).where("size(context) > 0").collect()
    assert [(r.doc_id, r.context[0].found) for r in found] == [(40, "jo(at)mail-7")]


def test_contexts_with_many_unknown_identifiers_count_and_lead_to_others(spark):
    # Made-up numbers.
    texts = [f"call +49 30 55501{k} now" for k in range(200, 320)] + [f"call 030-555{k} now" for k in range(100, 220)]
    texts += [f"dial 030-555{k} soon" for k in range(100, 111)] + ["dial 040-777 soon"] + [f"room {k} is free" for k in range(30)]
    found = personal_data.find_personal_data(documents(spark, texts)).where("size(context) > 0").collect()
    assert {r.doc_id for r in found} == set(range(120, 252))


def test_secrets_and_linked_parts(spark, odd):
    token = "Zx9" + "kQ7w" * 5
    texts = [f"user = bob99, then {token}", f"only {token}", f"user = bob99 {'. ' * 150} {token}", 'API_KEY: "abc_123.x" secret:token:abcdefgh token=abc', "AKIA" + "A1" * 8 + " AKIAB " + "0f" * 12, None]
    found = {r.doc_id: r for r in credentials.summarise_secrets(credentials.find_secrets(documents(spark, texts))).collect()}
    assert [("linked" in found[k].spans) for k in range(6)] == [True, False, False, False, False, False]
    assert found[3].spans == f"assign:0:{len('API_KEY: ' + chr(34) + 'abc_123.x')}"
    assert (found[4].n_access, found[4].n_hex, found[5].spans) == (1, 1, "")
    assert credentials.find_secrets(odd).count() == 7


def test_access_keys_and_prefixed_names_complete_a_secret(spark):
    # Made-up keys.
    access, secret = "AKIA" + "B2" * 8, "q7Rw/" * 8
    texts = [f"aws_access_key_id = {access}\naws_secret_access_key = {secret}", f"{access} {secret}", f"my_key_id = abc99\nvalue {secret}", f"value {secret}"]
    found = credentials.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[s.found for s in r.linked] for r in found] == [[secret], [secret], [secret], []]


def test_languages_of_held_out_texts(spark, odd):
    english = [f"the cat and the dog were walking there {k}" for k in range(30)]
    german = [f"der Hund und die Katze gingen dort über {k}" for k in range(30)]
    model = language_id.fit_languages(documents(spark, english).union(documents(spark, german, lang="de")), max_documents=1000)
    asked = documents(spark, ["THE DOG WERE THERE", "die Katze ÜBER", "12 !!", "x² ½"[1:], None, ""])
    found = language_id.identify_languages(asked, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.identify_languages(odd, model).count() == 7


def test_toxic_sentences_are_found_from_document_labels(spark, odd):
    clean = [" ".join(words(k, 8)) + ". fine weather today." for k in range(60)]
    toxic = [" ".join(words(k, 8)) + ". you are a grumblewort indeed." for k in range(30)]
    labelled = spark.createDataFrame([(t, 0) for t in clean] + [(t, 1) for t in toxic] + [(None, 1), ("x", None)], "text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    found = toxicity.score_toxicity(documents(spark, ["Good day. What a grumblewort! Bye.", "Good day.", None]), model).orderBy("doc_id").collect()
    assert found[0].score >= 0.7 and found[0].offending == ["What a grumblewort!"]
    assert found[1].score < 0.3 and found[2].score == 0
    assert toxicity.score_toxicity(odd, toxicity.fit_toxicity(labelled.limit(0))).count() == 7


def test_toxic_words_of_accented_letters_are_found(spark):
    # Invented words: the clean ones hold every three letters of the toxic one in a row.
    clean = [" ".join(words(k, 8)) + ". éàü àüö üöî öîû îûé." for k in range(60)]
    toxic = [" ".join(words(k, 8)) + ". éàü àüö éàüöîûé üöî öîû." for k in range(30)]
    model = toxicity.fit_toxicity(spark.createDataFrame([(t, 0) for t in clean] + [(t, 1) for t in toxic], "text string, toxic int"))
    found = toxicity.score_toxicity(documents(spark, ["Üöî. Öîû ÉÀÜÖÎÛÉ éàü.", "Éàü öîû. Àüö."]), model).orderBy("doc_id").collect()
    assert found[0].score >= 0.7 and found[0].offending == ["Öîû ÉÀÜÖÎÛÉ éàü."]
    assert found[1].score < 0.3


def test_leaks_and_paraphrases(spark, odd):
    items = [" ".join(words(k * 50, 30)) + ". the answer is forty two." for k in range(12)]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "")], "item_id long, text string")
    changed = items[3].split()
    changed[1:22:2] = ["other"] * 11
    half = items[5].split()
    half[1:22:2], half[-4:] = ["other"] * 11, ["is", "not", "known", "yet"]
    noise = " ".join(words(5000, 300))
    texts = [f"{noise} {items[2].upper()} {noise}", f"{noise} {' '.join(changed)} {noise}", f"{noise} {' '.join(half)} {noise}", noise, None]
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 2), (1, 3)}
    assert decontamination.find_leaks(odd, benchmark).count() == 0
    assert decontamination.find_leaks(odd, benchmark.limit(0)).count() == 0


def test_short_items_are_found_wherever_they_start(spark):
    items = [" ".join(words(k * 50, n)) for k, n in enumerate((6, 11, 16, 19, 40))]
    # The text around the copies is made of words of other items, which weigh as much as theirs.
    around = [w for k in range(20, 40) for w in words(k * 50, 10)]
    benchmark = spark.createDataFrame([*enumerate([*items, " ".join(around)])], "item_id long, text string")
    texts = [" ".join([*around[7:47:2], *around[:shift], item, *around[60:160:3]]) for item in items for shift in range(8)]
    found = decontamination.find_leaks(documents(spark, texts), benchmark).where("item_id < 5").collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k // 8) for k in range(40)}


@pytest.mark.parametrize("size", (4, 20, 32))
def test_overlapping_windows_fetch_every_word_once(size):
    fetched = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            fetched.append(np.size(at))
            return np.asarray(self)[at]

    random, lengths = np.random.default_rng(3), np.array([70, 0, 3, 500])
    begins = np.cumsum(lengths) - lengths + decontamination.WINDOW * np.arange(4)
    place = random.integers(0, 40, lengths.sum() + decontamination.WINDOW * 4)
    vectors = random.standard_normal((40, 3))
    starts = decontamination._window_starts(begins, lengths, size // 4)
    assert starts.tolist() == [b + k for b, n in zip(begins, lengths) for k in range(0, n, size // 4)]
    found = decontamination._window_vectors(vectors.view(Counted), place, starts, size)
    assert np.allclose(found, [vectors[place[s : s + size]].sum(0) for s in starts])
    assert sum(fetched) <= len(place)


def test_items_are_not_pieced_together_from_two_texts(spark):
    item = words(0, 30)
    texts = [" ".join(words(500, 20) + item[:15]), " ".join(item[15:] + words(700, 20)), " ".join(words(900, 20) + item)]
    found = decontamination.find_leaks(documents(spark, texts).coalesce(1), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.overlap) for r in found.collect()] == [(2, 7, 1.0)]


def test_places_in_a_vocabulary():
    hashes = np.random.default_rng(5).integers(0, 1 << 64, 5000, dtype=np.uint64)
    vocabulary = np.unique(np.append(hashes[:3000], hashes[:50] + np.uint64(1)))
    place = {word: k for k, word in enumerate(vocabulary.tolist())}
    sought = np.append(hashes, np.array([0, (1 << 64) - 1], np.uint64))
    assert decontamination._positions(vocabulary, sought).tolist() == [place.get(word, len(vocabulary)) for word in sought.tolist()]


def test_search_finds_copies_in_order_of_their_ids(spark):
    texts = [" ".join(words(k % 7 * 3, 12)) for k in range(90)] + ["rare", "rare", None, ""]
    found = search.search(documents(spark, texts), F.col("doc_id") % 20 == 0, k=6, shard_rows=16).collect()
    for query in range(0, 90, 20):
        copies = [d for d in range(90) if d % 7 == query % 7 and d != query][:6]
        assert [r.doc_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == copies
    alone = search.search(documents(spark, texts), F.col("doc_id") == 90).collect()
    assert [(r.query_id, r["rank"], r.doc_id) for r in alone] == [(90, 1, 91)]


@pytest.mark.parametrize("pass_terms", [search.PASS_TERMS, 40])
def test_search_equals_brute_force(spark, odd, monkeypatch, pass_terms):
    monkeypatch.setattr(search, "PASS_TERMS", pass_terms)
    texts = [" ".join(f"w{(k * 7 + j * j) % 50}" for j in range(5 + k % 20)) for k in range(150)]
    found = search.search(documents(spark, texts), F.col("doc_id") % 20 == 0, k=5, shard_rows=40).collect()
    counts = [Counter(t.split()) for t in texts]
    df, mean = Counter(w for c in counts for w in c), sum(c.total() for c in counts) / len(texts)
    for query in range(0, 150, 20):
        scores = {}
        for d, c in enumerate(counts):
            weights = [math.log1p((150 - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w in counts[query] if c[w]]
            if d != query and weights:
                scores[d] = sum(weights)
        best = sorted(scores.values(), reverse=True)[:5]
        assert [r.score for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == pytest.approx(best)
    assert search.search(odd, F.col("doc_id") % 20 == 0).count() == 0


def test_search_returns_only_the_best_of_all_shards_of_a_task(spark, monkeypatch):
    texts = [" ".join(words(0, 40))] + [" ".join(words(0, k) + words(1000 * k, 40 - k)) for k in range(1, 40)]  # later ones match better
    answers, answer = [], search._answer
    monkeypatch.setattr(search, "_answer", lambda *args: answers.append(answer(*args)) or answers[-1])
    found = search.search(documents(spark, texts).coalesce(1), F.col("doc_id") == 0, k=3, shard_rows=8).collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: r["rank"])] == [39, 38, 37]
    assert [a.count() for a in answers] == [3]


def test_revisits(spark):
    rows = [
        (1, "http://A.org/x/", 100, "response", {"ETag": "v1", "Server": "s", "Date": "d1"}, "old"),
        (2, "https://a.org:443/x#top", 5000, "response", {"etag": "v2", "Server": "s", "Date": "d2"}, "new"),
        (3, "http://a.org/x", 5000, "revisit", {"ETag": "v1", "Date": "d3", "Server": "other"}, None),
        (4, "http://a.org/x", 9000, "revisit", {"ETag": "v2", "Date": "d4"}, None),
        (5, "http://a.org/x", 9001, "revisit", {"ETag": "v9"}, None),
        (6, "http://a.org/y", 9001, "revisit", None, None),
        (7, None, None, "revisit", {}, None),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, at long, kind string, headers map<string,string>, body string")
    found = {r.record_id: r for r in revisits.resolve_revisits(captures.withColumn("captured_at", F.timestamp_seconds("at"))).collect()}
    assert {k: (r.status, r.source_id, r.body) for k, r in found.items()} == {
        1: ("response", 1, "old"), 2: ("response", 2, "new"), 3: ("resolved", 1, "old"), 4: ("resolved", 2, "new"),
        5: ("mismatched", None, None), 6: ("missing", None, None), 7: ("missing", None, None),
    }
    assert found[3].headers == {"etag": "v1", "server": "s", "date": "d3"}


@pytest.mark.parametrize("revisit, url, etag, status", [
    ("http://a.org/s?next=/", "http://a.org/s?next=", "v", "missing"), ("http://a.org/s/?q=1", "http://A.org/s?q=1", "v", "resolved"),
    ("http://a.org/x", "http://a.org/x", 'W/"v"', "resolved"), ("http://a.org/x?", "http://a.org/x?", "w", "mismatched"),
])
def test_urls_and_tags_of_revisits(spark, revisit, url, etag, status):
    rows = [(1, url, 100, "response", {"ETag": etag.removeprefix("W/") if etag != "w" else "v"}, "b"), (2, revisit, 200, "revisit", {"ETag": etag}, None)]
    captures = spark.createDataFrame(rows, "record_id long, url string, at long, kind string, headers map<string,string>, body string")
    found = revisits.resolve_revisits(captures.withColumn("captured_at", F.timestamp_seconds("at"))).where("record_id = 2").first()
    assert found.status == status
