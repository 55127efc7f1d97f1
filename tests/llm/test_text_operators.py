"""Brute-force comparisons and round trips on small rows; all texts here are made up for the tests."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from starforge.llm.bpe import decode_ids, encode_texts, read_vocabulary, token_digests
from starforge.llm.components import connected_components
from starforge.llm.decontaminate import find_leaks
from starforge.llm.fingerprints import compare_fingerprints, weighted_samples
from starforge.llm.jaccard_join import close_pairs, document_sets, jaccard_components, shingle_table
from starforge.llm.quality import fit_ordinal, grade_documents, rated_sample, select_documents
from starforge.llm.repeats import remove_repeats

SPACE = r"[^\x20\x09-\x0D]+"
ODD = [(9001, None), (9002, ""), (9003, " \n\t "), (9004, "one"), (9005, "ONE"), (9006, "é" * 3000), (9007, "x y " * 3000)]


def made_documents(seed: int, groups: int = 40) -> list[tuple[int, str | None]]:
    """Groups of copies with a few changed words, of 1 to 200 words."""
    rng, rows = random.Random(seed), []
    for _ in range(groups):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 4, 5, 6, 9, 12, 20, 40, 80, 200]))]
        for _ in range(rng.choice([1, 2, 4, 9])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(300)}"
            rows.append((3 * len(rows) + 1, " ".join(words)))
    return rows + ODD


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def components_by_force(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {doc: doc for doc in sets}

    def top(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {doc: (len(sets[doc]), top(doc)) for doc in sets}


def test_similar_documents_share_a_component(spark):
    rows = made_documents(1)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(frame(spark, rows)).collect()}
    assert found == components_by_force(rows)


def test_null_and_shared_ids_link_by_their_own_text(spark):
    words = [f"w{i}" for i in range(100)]
    near = [" ".join(words[:n]) for n in (100, 99, 98)]
    rows = [(None, near[0]), (None, near[0]), (None, near[1]), (7, near[2]), (7, "another text of words"), (8, "x y z")]
    found = sorted((r.n_shingles, r.component_id) for r in jaccard_components(frame(spark, rows)).collect())
    assert found == [(1, 7), (1, 8), (94, 7), (95, 7), (96, 7), (96, 7)]
    docs = frame(spark, rows)
    wanted = document_sets(docs).where("doc_id = 7").select("doc_id", "set")
    assert sorted(len(r.shingles) for r in shingle_table(docs, wanted).collect()) == [1, 94]


def test_no_documents_no_components(spark):
    assert jaccard_components(frame(spark, [])).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 100), (200, 201)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {i: 0 for i in range(51)} | {200: 200, 201: 200}


def kept_by_force(rows, window=13):
    first, kept = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(SPACE, text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i:i + window]), doc) < doc:
                gone[i:i + window] = [True] * window
        kept[doc] = (" ".join(w for w, g in zip(words, gone, strict=True) if not g), len(words), sum(gone))
    return kept


@pytest.mark.parametrize("slice_bytes", [500, 1 << 22])
def test_repeated_windows_are_removed_once_seen(spark, slice_bytes):
    rows = made_documents(2)
    docs = frame(spark, rows).selectExpr("*", "'kept' as source", "7 as n_words")
    result = remove_repeats(docs, slice_bytes=slice_bytes)
    assert result.columns == ["doc_id", "text", "source", "kept_text", "n_words", "n_removed"]
    assert {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in result.collect()} == kept_by_force(rows)


def test_removal_of_nothing(spark):
    assert remove_repeats(frame(spark, [])).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.environ["TOKENIZER_DIR"])


TEXTS = ["", None, "It's WE'LL, ok?", "ΑΣ İstanbul ß ½ 日本語", "a<|endoftext|> b", "\x1c a\x85b", "word " * 500, "z" * 700, "<|startoftext|>"]


def test_encoding_equals_the_tokenizers_library(spark, vocabulary):
    rows = list(enumerate(TEXTS))
    encoded = encode_texts(frame(spark, rows), vocabulary)
    reference = Tokenizer.from_str(vocabulary)
    decoded = {r.doc_id: r for r in decode_ids(encoded, vocabulary).collect()}
    digests = {r.doc_id: r for r in token_digests(frame(spark, rows), vocabulary).collect()}
    for doc, text in rows:
        expected = reference.encode(text or "", add_special_tokens=False).ids
        back = reference.decode(expected, skip_special_tokens=False)
        assert (decoded[doc].token_ids, decoded[doc].decoded) == (expected, back)
        assert digests[doc].n_tokens == len(expected)
        assert digests[doc].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()


def test_benchmark_passages_are_found_despite_changed_words(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [[word() for _ in range(n)] for n in (14, 30, 60)]
    around = lambda words: " ".join([word() for _ in range(40)] + words + [word() for _ in range(40)])
    changed = list(items[1])
    changed[15] = "other"
    rows = [(1, around(items[0])), (2, around(changed).upper()), (3, around(items[2][20:40])), (4, around([])), (5, around(items[2][:9])), *ODD]
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (7, None), (8, "too short"), (None, "no id")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(frame(spark, rows), benchmark).collect()}
    assert found == {(1, 0), (2, 1), (3, 2)}


def test_passages_are_found_wherever_words_changed(spark):
    """A stretch of 13 words out of a longer item and whole items of 1 to 12 words, with every choice of changed words."""
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in (*range(1, 13), 40)}
    rows, expected = [], set()
    for n, item in items.items():
        passage = item[10:23] if n == 40 else item
        for changed in itertools.combinations(range(len(passage)), 2 if n >= 10 else 1 if n >= 5 else 0):
            expected.add((len(rows), n))
            words = ["other" if i in changed else word for i, word in enumerate(passage)]
            rows.append((len(rows), " ".join(["before"] * 5 + words + ["after"] * 5)))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(frame(spark, rows), benchmark).collect()} == expected
    assert find_leaks(frame(spark, rows), benchmark.where("item_id < 0")).count() == 0


def test_fingerprints_estimate_weighted_similarity(spark):
    rows = [r for r in made_documents(3, 60) if r[0] != 9006]
    found = {r.doc_id: r for r in compare_fingerprints(frame(spark, rows)).collect()}
    ordered, errors = sorted(rows, key=lambda r: -r[0]), []
    for i, (doc, text) in enumerate(ordered):
        text, following = text or "", ordered[(i + 1) % len(ordered)][1] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert found[doc].n_chars == len(text)
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own, other = Counter(text.lower().split()), Counter(edited.lower().split())
        if len(own) > 15:
            errors.append(found[doc].near_edited - (own & other).total() / (own | other).total())
    assert len(found) == len(rows) and abs(sum(errors) / len(errors)) < 0.05 and max(map(abs, errors)) < 0.35
    by_text = defaultdict(set)
    for doc, text in rows:
        by_text[text or ""].add(found[doc].fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())


def test_samples_estimate_similarity_of_fractional_weights(spark):
    rng, rows, errors = random.Random(5), [], []
    for pair in range(60):
        for term in range(40):
            weight = 10 ** rng.uniform(-2, 2)
            rows += [(0, 2 * pair, term, weight), (0, 2 * pair + 1, term, weight * rng.choice([1.0, 1.0, 0.5, 1.7]))]
    rows += [(0, 500, 1, 0.0)]
    found = {r.bag: r.samples for r in weighted_samples(spark.createDataFrame(rows, "range int, bag long, term long, weight double")).collect()}
    weights = {(bag, term): weight for _, bag, term, weight in rows}
    for left in range(0, 120, 2):
        both = [(weights[left, term], weights[left + 1, term]) for term in range(40)]
        same = sum(a == b for a, b in zip(found[left], found[left + 1], strict=True)) / len(found[left])
        errors.append(same - sum(map(min, both)) / sum(map(max, both)))
    assert len(found) == 120 and abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 0.3


def test_fingerprints_of_odd_tables(spark):
    assert compare_fingerprints(frame(spark, [])).collect() == []
    rows = compare_fingerprints(frame(spark, [(None, "a b"), (1, "a b"), (1, "a b"), (None, None)])).collect()
    assert len(rows) == 4 and len({r.fingerprint for r in rows if r.n_chars}) == 1


def test_repeated_words_weigh_in_fingerprints(spark):
    rows = [(side, "same " * 6000 + " ".join(f"w{side}x{i}" for i in range(30))) for side in (1, 2)]
    assert all(r.near_next > 0.9 for r in compare_fingerprints(frame(spark, rows)).collect())


def test_grades_hold_on_unseen_documents(spark):
    rng = random.Random(8)
    plain = [f"word{i}" for i in range(400)]
    marks = (["###", "$$$"], ["rude", "nasty"], [])

    def text(grade):
        words = [rng.choice(plain) for _ in range(rng.randrange(5, 200))]
        return " ".join(words + [rng.choice(marks[grade]) for _ in range(4) if marks[grade]])

    rows = [(i, text(i % 3)) for i in range(900)]
    docs, ratings = frame(spark, rows), spark.createDataFrame([(i, i % 3) for i in range(600)], "doc_id long, grade int")
    graded = grade_documents(docs, fit_ordinal(rated_sample(docs, ratings), sparsity=0.005)).where("doc_id >= 600").collect()
    right = sum((r.tail_probability >= 0.5) == (r.doc_id % 3 == 2) for r in graded)
    assert right / len(graded) > 0.95
    kept = select_documents(frame(spark, rows + ODD[:3]), docs, ratings)
    assert not {r.doc_id for r in kept.collect()} & {9001, 9002, 9003}


def test_large_unlike_sets_are_ruled_out_before_their_shingles_are_compared(spark):
    rng = random.Random(11)
    base = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    texts = [" ".join(base), " ".join(base[:1500] + [f"v{i}" for i in range(1500)]), " ".join([*base[:2990], "x"]), " ".join(base[:2450]), " ".join(base[:2040])]
    docs = frame(spark, list(enumerate(texts)))
    sets = document_sets(docs).select("doc_id", "set").checkpoint()
    codes = {r.doc_id: r.set for r in sets.collect()}
    pairs = spark.createDataFrame([(codes[0], codes[i]) for i in (1, 2, 3)] + [(codes[3], codes[4])], "a long, b long")
    found = {r.b for r in close_pairs(pairs, shingle_table(docs, sets)).collect()}
    assert found == {codes[2], codes[3], codes[4]}  # The last two sketches differ in width.


@pytest.mark.parametrize("rated", [0, 2])
def test_selection_without_telling_ratings_keeps_documents_with_words(spark, rated):
    rows = [(1, "some words"), (1, "some words"), (2, None), (3, " "), (None, "more words"), (4, "last words")]
    docs = spark.createDataFrame([(*row, 0.5) for row in rows], "doc_id long, text string, tail_probability double")
    ratings = spark.createDataFrame([(1, 5), (4, 5)][:rated], "doc_id long, grade int")
    kept = select_documents(docs, docs, ratings).collect()
    assert sorted((r.doc_id or 0, r.tail_probability) for r in kept) == [(0, 1.0), (1, 1.0), (1, 1.0), (4, 1.0)]
    assert select_documents(docs.limit(0), docs.limit(0), ratings).count() == 0
