"""Each text operator against plain Python on small rows, odd ones included."""

import dataclasses
import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from spokewise.llm import bpe, chat, exact, imatch, language, licenses, lines, mixing, passages, similar, storage
from spokewise.llm.queries import tokenizer_definition

WHITE = r"[\x20\x09-\x0D]"
SCHEMA = "doc_id bigint, text string, lang string, id string"  # id: a name that the operators use inside


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, and null, empty, blank and very long ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    rows = [" ".join(base), " ".join(base), "  ".join(base).upper(), None, "", " \n\t", "one", "one", "Two words"]
    for edits in (1, 1, 2, 3, 9, 40):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(120)] = f"new{rng.randrange(10**6)}"
        rows.append(" ".join(copy))
    for _ in range(6):
        own = [rng.choice(words) for _ in range(80)]
        rows.append("\n".join([" ".join(own[:40]), " ".join(base[20:85]), " ".join(own[40:]), " ".join(base[:9])]))
    rows.append(" ".join(rng.choice(words) for _ in range(30_000)))
    return dict(enumerate(rows, 10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_equal_texts_keep_the_longest(docs, no_docs, texts):
    plain = {i: re.sub(WHITE, "", t or "") for i, t in texts.items()}
    for row in exact.exact_duplicates(docs).collect():
        group = [i for i in texts if plain[i] == plain[row.doc_id]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), keep == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(plain[row.doc_id].encode()).hexdigest()
    assert exact.exact_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("pair_cost", [50.0, 1e12], ids=["exact segments", "one-deletion segments"])
def test_near_duplicates_find_every_link(docs, texts, pair_cost, monkeypatch):
    monkeypatch.setattr(similar, "_PAIR_COST", pair_cost)
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", fold(t))
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.near_duplicates(docs, 3, 90).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize("merged", [False, True], ids=["exact segments", "one-deletion segments"])
@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_a_signature(percent, merged):
    rng = np.random.default_rng(percent)
    bands = [dataclasses.replace(b, merged=b.segments // 2 if merged else 0) for b in similar.allocate(percent, {k: 10**5 for k in range(12)}, 4000)]
    lows = np.array([b.low for b in bands])

    def found(shingles):
        return {int(s) for k in similar.bands_of(len(shingles), lows, percent) for s in similar.signatures(shingles, bands[k], k, percent)}

    for _ in range(1500):
        pool = rng.integers(0, 2**63, 2000, dtype=np.uint64)
        both = int(np.exp(rng.uniform(0, 6)))
        differ = both * (100 - percent) // percent
        lost = int(rng.integers(0, differ + 1))
        first, second = np.sort(pool[: both + lost]), np.sort(np.concatenate([pool[:both], pool[1000 : 1000 + differ - lost]]))
        assert found(first) & found(second), (both, differ, lost)


def test_near_duplicates_of_nothing(no_docs):
    assert similar.near_duplicates(no_docs).count() == 0


def test_repeated_passages_are_cut(docs, no_docs, texts):
    seen, want = {}, {}
    for i, t in texts.items():
        w = (t or "").split()
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if seen.setdefault(tuple(w[k : k + 50]), i) < i:
                gone[k : k + 50] = [True] * 50
        want[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g))
    left = passages.remove_passages(docs, passages.repeated_passages(docs))
    assert {r.doc_id: tuple(r[1:]) for r in left.collect()} == want
    assert passages.remove_passages(no_docs, passages.repeated_passages(no_docs)).count() == 0


def _keys(words, percent):
    """The keys by which lines with these sets of words meet."""
    sizes = np.array([len(w) for w in words])
    at = np.concatenate([np.arange(n) for n in sizes])
    keys, use = lines.meeting_keys(np.concatenate([np.sort(w) for w in words]), at, sizes, percent)
    return [set(k[u].tolist()) for k, u in zip(np.split(keys, np.cumsum(sizes)[:-1]), np.split(use, np.cumsum(sizes)[:-1]), strict=True)]


@pytest.mark.parametrize("percent", [50, 75, 80, 90])
def test_similar_lines_meet(percent):
    rng = np.random.default_rng(percent)
    met = 0
    for _ in range(3000):
        both = int(rng.integers(1, 60))
        differ = both * (100 - percent) // percent
        own = int(rng.integers(0, differ + 1))
        words = rng.permutation(np.unique(rng.integers(1 << 44, 1 << 49, both + differ, dtype=np.uint64)))
        if differ and len(words) == both + differ:
            left, right = _keys([words[: both + own], np.concatenate([words[:both], words[both + own :]])], percent)
            assert left & right
            met += 1
    assert met > 1000


@pytest.mark.parametrize("single", range(5))
def test_similar_lines_with_words_of_their_own_meet(single):
    """Words that occur once have no rarity above 0 and come first in a line."""
    rng = np.random.default_rng(single)
    for _ in range(500):
        both = rng.choice(1 << 20, 16, replace=False).astype(np.uint64) + np.uint64(1 << 44)
        own = rng.choice(1 << 20, 4, replace=False).astype(np.uint64) + np.uint64(1 << 45)
        own[:single] -= np.uint64(1 << 45)
        left, right = _keys([np.concatenate([both, own]), both], 80)
        assert left & right
        assert len(left) <= 9 - 2 * single


def test_lines_with_single_words_in_common_do_not_meet():
    words = np.arange(1, 41, dtype=np.uint64) << np.uint64(44)
    left, right = _keys([words[:20], np.concatenate([words[:20:4], words[20:35]])], 80)
    assert left and right and not left & right


def test_lines_like_an_earlier_one_go(docs, no_docs, texts):
    before, want = [], set()
    for i, t in texts.items():
        for n, line in enumerate((t or "").split("\n")):
            words = set(fold(line).split())
            if words:
                if any(100 * len(words & other) >= 80 * len(words | other) for other in before):
                    want.add((i, n))
                before.append(words)
    found = lines.repeated_lines(docs)
    assert {tuple(r) for r in found.collect()} == want
    left = {r.doc_id: r.text for r in lines.remove_lines(docs, found).collect()}
    assert left == {i: t and "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in want) for i, t in texts.items()}
    assert lines.repeated_lines(no_docs).count() == 0


def test_lines_of_one_key_may_outnumber_those_compared_at_first(spark, monkeypatch):
    monkeypatch.setattr(lines, "_REACH", 3)
    rng = np.random.default_rng(5)
    texts = [" ".join([*(f"same{k}" for k in range(12)), *(f"w{k}" for k in rng.choice(9, 4, replace=False))]) for _ in range(60)]
    want, before = set(), []
    for i, text in enumerate(texts):
        words = set(text.split())
        if any(100 * len(words & other) >= 90 * len(words | other) for other in before):
            want.add(i)
        before.append(words)
    assert 0 < len(want) < 60
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 90).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id for r in found} == want


def test_lines_of_a_repeated_row_are_not_their_own_copies(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, text), (1, text), (2, f"{text} more"), (3, "more or less")], "doc_id bigint, text string")
    assert {tuple(r) for r in lines.repeated_lines(docs).collect()} == {(2, 0)}


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    table = storage.stored(spark.range(1000).repartition(5, "id"))
    assert disk.getAllFiles().size() <= before
    assert table.count() == 1000
    storage.discard(table)


def test_long_lists_of_lines_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(similar, "_SMALL_ROWS", 10)
    docs = spark.createDataFrame([(1, "a\n" * 20)], "doc_id bigint, text string")
    for n, hinted in ((5, True), (20, False)):
        gone = spark.range(n).selectExpr("1L as doc_id", "id as line")
        plan = lines.remove_lines(docs, gone)._jdf.queryExecution().logical().toString()
        assert ("strategy=broadcast" in plan) == hinted


def test_tokens_equal_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(path), random.Random(1)
    for row in bpe.encode_texts(docs, tokenizer_definition(path)).collect():
        assert row.token_ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(row.token_ids)
    own, signs = bpe.load_tokenizer(tokenizer_definition(path)), "aabbtheinrs'0éİΣß🙂*-. \x1c字\n<|endoftext|>"
    for _ in range(2000):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(40))) + rng.choice(["", "<|endoftext|>", "a" * 20])
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(own.encode(text)).decode() == library.decode(ids, skip_special_tokens=False)


def test_chats_are_read_back_whole(spark):
    # made-up turns, some of which imitate the template's control strings
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a\\b</s>"), (2, 1, "assistant", "x"), (2, 0, "tool [TEXT]", None), (3, None, None, "y")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    found = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    want = {1: ("user\n</s>[INST] ok [/INST]\nassistant\na\\b</s>\n", "a\\b</s>", True), 2: ("tool [TEXT]\n\nassistant\nx\n", "x", False), 3: ("\ny\n", "", False)}
    for conv, (turns, loss, valid) in want.items():
        row = found[conv]
        assert row.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256, row.valid) == (len(loss), hashlib.sha256(loss.encode()).hexdigest(), valid)
    written = "".join(s.text for r in formatted.where("conv_id = 1").orderBy("position").collect() for s in r.segments)
    assert written.count("</s>") == 1 and written.count("[INST]") == 1


def test_license_phrases_and_their_places(spark):
    rows = [(1, "Under the GNU General Public License, version 3."), (2, "mit mit license; CC BY-NC 4.0 / mit License"), (3, None), (4, "gnu general"), (5, "")]
    found = {r.doc_id: tuple(r[1:7]) for r in licenses.summarize_licenses(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"))).collect()}
    assert found[1] == (8, 1, 2, 2, "gpl", "gpl,gpl-3.0")
    assert found[2] == (10, 3, 1, 8, "cc-by,mit", "cc-by,cc-by-nc-4.0,mit")
    assert found[3] == found[5] == (0, 0, None, None, "", "")
    assert found[4] == (2, 0, None, None, "", "")


def test_languages_of_held_out_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    models = language.train_languages(docs.where("doc_id % 4 > 0"))
    found = language.predict_languages(docs.where("doc_id % 4 = 0"), models, keep=("lang",)).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(1, None), (2, "123 !!"), (3, "")], "doc_id bigint, text string")
    assert {(r.lang_pred, r.score, r.accepted) for r in language.predict_languages(odd, models).collect()} == {("und", 0.0, False)}


def test_fingerprints_tell_edits_from_other_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("n_chars > 1000")
    lexicon = imatch.term_lexicon(docs)
    prints = [r.fingerprint for r in imatch.add_fingerprints(docs, lexicon).orderBy("doc_id").collect()]
    cut = [r.text[: len(r.text) * 3 // 4] for r in docs.orderBy("doc_id").collect()]
    edited = [imatch.fingerprint_of(t, lexicon) for t in cut]
    closer = [imatch._likeness(a, b) > imatch._likeness(a, c) for a, b, c in zip(prints, edited, edited[1:], strict=False)]
    assert sum(closer) >= 0.9 * len(closer)
    assert imatch.fingerprint_of(None, lexicon) == imatch.fingerprint_of("", lexicon) == ""


def test_rates_meet_reachable_targets(spark):
    rows = [(i, 100.0, [0.9, 0.1] if i % 4 else [0.2, 0.8]) for i in range(400)]
    posteriors = spark.createDataFrame(rows, "doc_id bigint, n_tokens double, posterior array<double>")
    rated = mixing.fit_rates(posteriors, ["a", "b"], {"a": 0.5, "b": 0.5}, tokens=20_000, stay=1e-6).collect()
    totals = [sum(r.rate * r.n_tokens * r.posterior[k] for r in rated) for k in (0, 1)]
    assert totals == pytest.approx([10_000, 10_000], rel=1e-3)
    assert min(r.rate for r in rated) >= 0


@pytest.mark.parametrize("low", [30, 300, 700])
def test_mixing_keeps_good_documents(spark, monkeypatch, low):
    kinds = {i: "low" if i < low else "toxic" if i < low + 20 else "good" for i in range(1000)}
    docs = spark.createDataFrame([(i, "x") for i in kinds], "doc_id bigint, text string")
    rows = [(i, 100.0, [float(k == d) for d in ("good", "low", "toxic")]) for i, k in kinds.items()]
    posteriors = spark.createDataFrame(rows, "doc_id bigint, n_tokens double, posterior array<double>")
    monkeypatch.setattr(corpus_pipeline, "labelled_domains", lambda *_: None)
    monkeypatch.setattr(mixing, "train_domains", lambda *_: None)
    monkeypatch.setattr(mixing, "domain_posteriors", lambda *_: (posteriors, ["good", "low", "toxic"]))
    used = Counter(kinds[r.doc_id] for r in corpus_pipeline.mix_domains(spark, docs, "").collect())
    good = 980 - low
    assert (used["good"], used["toxic"]) == (good, 0)
    assert used["low"] == pytest.approx(min(low, good / 9), rel=0.35)


def test_rows_with_one_doc_id_become_one(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (1, "short"), (2, "other words"), (2, None)]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_near_copies):
        assert sorted((r.doc_id, r.text) for r in stage(spark, docs, "").collect()) == [(1, text), (2, "other words")]
    rates = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, 1.0)], "doc_id bigint, rate double")
    assert mixing.draw(docs, rates).count() == len(rows)


def test_domains_without_common_words(spark):
    rows = [(1, None), (2, ""), (3, "x" * 500), (4, " ")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labelled = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, None)], "doc_id bigint, domain string")
    posteriors, domains = mixing.domain_posteriors(docs, mixing.train_domains(docs, labelled))
    assert domains == ["a", "b"]
    assert all(r.posterior == pytest.approx([2 / 3, 1 / 3], abs=0.01) for r in posteriors.collect())
