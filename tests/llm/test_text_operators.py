"""Each text operator against a plain version of itself, on small made-up rows that include odd ones.

All texts, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from starload.llm.components import components
from starload.llm.decontamination import benchmark_passages
from starload.llm.exact_dedup import drop_copies, text_groups
from starload.llm.language_id import identify, learn_profile
from starload.llm.line_dedup import drop_repeated_lines
from starload.llm.ngram_join import near_copies
from starload.llm.packing import final_cuts, pack
from starload.llm.personal_data import find_personal_data, span_list
from starload.llm.quality_trees import score_quality
from starload.llm.token_counts import count_tokens
from starload.llm.url_reputation import host_reputation, judge_urls

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "sa") for b in ("ban", "det", "fir", "gol", "hum", "jat", "kev")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


BASE = prose(1, 120)
ODD_TEXTS = [
    None, "", "   \n\t ", "one", "it's  I'll 've 'x ' s", "a b c\n\n  d", "Ünïcode Straße ΣΑΣ é́ 漢字 👩‍👩‍👧 x²",
    "<|endoftext|>tail<|endoftext|>", "\x1c\x85 ​|", "x" * 5000, "9" * 3000 + " 12.5", BASE, BASE, BASE.upper(),
    BASE.replace("kaban", "other", 1), prose(2, 6000), prose(3, 40) + ".\n" + prose(4, 40) + ".",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with extra columns whose names the operators use inside."""
    rows = [(i, t, "x", i % 2, None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, set_id int, digest string").repartition(3)


def tokenizer(name: str):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_equal_the_library(docs):
    path, library = tokenizer("byte_bpe_50k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect()}
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(ODD_TEXTS)}
    assert got == want
    assert count_tokens(docs.limit(0), path).count() == 0


def test_packing_is_an_exact_round_trip(docs):
    path, library = tokenizer("word_bpe_49k.json")
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in enumerate(ODD_TEXTS)}
    rows = pack(docs, path, window=256).collect()
    covered = {i: [] for i in ids}
    sequences = {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
        covered[r.doc_id] += range(r.start, r.start + r.length)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sorted(covered[i]) == list(range(len(ids[i]))) for i in ids)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert pack(docs.limit(0), path).count() == 0


def test_the_last_tokens_fill_power_of_two_sequences():
    assert final_cuts(96, 4096) == [64, 96]
    assert final_cuts(4095, 4096) == [4095]
    assert final_cuts(4096, 4096) == [4096]


def test_equal_texts_keep_the_largest_id(docs):
    groups = {}
    for i, t in enumerate(ODD_TEXTS):
        groups.setdefault(t or "", []).append(i)
    for support in (1e-4, 0.5):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in text_groups(docs, support=support).collect()}
        assert got == {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert text_groups(docs.limit(0)).count() == 0


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return set(zip(*[words[i:] for i in range(size)]))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_copies_equal_all_pairs(spark, size, percent):
    texts = list(ODD_TEXTS)
    rng = random.Random(5)
    for _ in range(40):  # a family of near copies around the threshold
        words = BASE.split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice("pqrst") * 3
        texts.append(" ".join(words))
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(df, size, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_components_of_a_chain_and_a_loop(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {i: 0 for i in range(21)} | {30: 30, 31: 30}


def test_later_lines_that_match_go(spark):
    line, near = prose(7, 40), prose(7, 40).rsplit(" ", 1)[0] + " changed"
    rows = [(1, f"{line}\nfirst"), (2, f"{near}\n\nsecond"), (3, None), (4, f"{line}\n{line}")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (f"{line}\nfirst", 2, 0), 2: ("\nsecond", 3, 1), 3: (None, 0, 0), 4: ("", 2, 2)}


def test_lines_stay_without_an_earlier_match(spark):
    words = prose(21, 60).split()
    lines = [" ".join(words[:-6] + ["end"] * 6), " ".join(["start"] * 6 + words[6:]), " ".join(words)]
    rng = random.Random(6)
    for _ in range(60):  # a family around the threshold, so that matches chain
        changed = list(words)
        for _ in range(rng.randrange(4)):
            changed[rng.choice([0, 1, 2, 20, 40, 57, 58, 59])] = rng.choice("pqrst") * 3
        lines.append(" ".join(changed))
    sets = [shingles(line, 5) for line in lines]
    kept = [i for i, a in enumerate(sets) if not any(100 * len(a & b) >= 80 * len(a | b) for b in sets[:i])]
    assert kept[:2] == [0, 1] and 2 not in kept
    rows = [(1, "\n".join(lines[:10])), (2, "\n".join(lines[10:]))]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [line for r in got for line in r.text.split("\n") if line] == [lines[i] for i in kept]


def test_personal_data_is_checked(spark):
    texts = {
        1: "é👩 write to a.b@mail.example.org or 10.0.0.256, 10.0.0.25",
        2: "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        3: "+1 (555) 010-9999 and GB82 WEST 1234 5698 7654 32 but GB83 WEST 1234 5698 7654 32",
        4: None,
        5: "call 555-010-9999 now; order 555-010-9999",
        6: "0" * 20000,
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_personal_data(df).select("doc_id", span_list(F.col("found")).alias("spans")).collect()}
    place = lambda i, kind, part: f"{kind}:{texts[i].index(part)}:{texts[i].index(part) + len(part)}"
    assert got[1] == ",".join([place(1, "email", "a.b@mail.example.org"), f"ip:{texts[1].rindex('10.0')}:{len(texts[1])}"])
    assert got[2] == place(2, "card", "4111 1111 1111 1111")
    assert got[3] == ",".join([place(3, "phone", "+1 (555) 010-9999"), place(3, "iban", "GB82 WEST 1234 5698 7654 32")])
    assert got[4] == "" and got[6] == ""
    assert got[5].startswith(place(5, "local_phone", "555-010-9999"))


def test_account_numbers_end_at_their_country_s_length(spark):
    texts = ["GB82WEST12345698765432 Please pay", "GB82 WEST 1234 5698 7654 32 The bank", "DE89370400440532013000 BIC COBADEFF",
             "DE89370400440532013000 GB82WEST12345698765432", "GB82WEST123456987654321"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_personal_data(df).select("doc_id", span_list(F.col("found")).alias("spans")).collect()}
    assert got == {0: "iban:0:22", 1: "iban:0:27", 2: "iban:0:22", 3: "iban:0:22,iban:23:45", 4: ""}


def test_context_reaches_over_earlier_matches(spark):
    text = "Phone: 020 1234 5678, 020 8765 4321" + " and so on" * 4 + " 020 1111 2222"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert find_personal_data(df).select(span_list(F.col("found"))).first()[0] == "local_phone:7:20,local_phone:22:35"


def test_benchmark_passages_are_found(spark):
    item, other = prose(11, 30), prose(12, 25)
    rows = [(1, prose(13, 50) + " " + item.upper() + " " + prose(14, 50)), (2, prose(15, 200)), (3, None), (4, " ".join(other.split()[:12])),
            (5, other + " more"), (6, "just four words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(0, item), (1, other), (2, None), (3, "Just four words here")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start_word) for r in benchmark_passages(docs, bench).collect()}
    assert got == {(1, 0, 50), (5, 1, 0), (6, 3, 0)}
    assert benchmark_passages(docs, bench.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    english, german = "the house and the garden of the king ", "der garten und das haus von dem könig ist "
    labelled = spark.createDataFrame([(english * 20, "en"), (german * 20, "de"), ("??", None)], "text string, lang string")
    rows = [(1, english, None, "a.example.org", "org"), (2, german, "de", "a.example.org", "org"), (3, None, "de", None, None), (4, "", "en", "b", "b")]
    pages = spark.createDataFrame(rows, "id long, text string, declared string, host string, suffix string")
    got = {r.id: r.lang for r in identify(pages, learn_profile(labelled)).collect()}
    assert got == {1: "en", 2: "de", 3: None, 4: None}
    assert {r.lang for r in identify(pages, learn_profile(labelled.limit(0))).collect()} == {None}


def test_short_and_unusual_texts_take_the_declared_language(spark):
    english, german = "the house and the garden of the king ", "der garten und das haus von dem könig ist "
    number = "8316107434564120 4761598977407687"
    rows = [(i, english * 20, "en", "a") for i in range(30)] + [(i, german, "de", "b") for i in range(30, 40)]
    rows += [(50, number, "en", "a"), (51, number, "de", "b"), (52, "A.", "de", "new"), (53, number, None, "b"), (54, number, None, "new2"),
             (55, " \n ", "en", "a"), (56, "the king " + number, "en", "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    pages = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit("").alias("suffix"))
    got = {r.id: r.lang for r in identify(pages, learn_profile(docs.where("doc_id < 50"))).where("id >= 50").collect()}
    assert got == {50: "en", 51: "de", 52: "de", 53: "de", 54: None, 55: None, 56: "en"}
    assert {r.doc_id for r in known_language(spark, docs, "").collect()} == {r[0] for r in rows} - {55}
    undeclared = docs.withColumn("lang", F.lit(None).cast("string"))
    assert known_language(spark, undeclared, "").count() == len(rows) - 1


def test_small_hosts_lean_on_their_domain(spark):
    rows = [("a.bad.example", 0)] * 60 + [("b.bad.example", 1)] + [("good.example", 1)] * 60 + [(None, 1), ("x", None)]
    outcomes = spark.createDataFrame(rows, "host string, good int")
    shares = {r.host: r for r in host_reputation(outcomes).collect()}
    assert set(shares) == {"a.bad.example", "b.bad.example", "good.example"}
    assert shares["a.bad.example"].upper < 0.5 < shares["good.example"].lower
    assert shares["b.bad.example"].mean < 1
    pages = spark.createDataFrame([(1, "http://A.bad.example/x"), (2, "https://good.example/y?z"), (3, None), (4, "no host"),
                                   (5, "http://a.bad.example/ok/1")], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes, [("allow", "bad.example/ok/")]).collect()}
    assert got == {1: ("a.bad.example", "/x", None, "block"), 2: ("good.example", "/y", None, "allow"), 3: ("", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("a.bad.example", "/ok/1", "bad.example/ok/", "allow")}


def test_hosts_without_labels_are_judged_by_their_domain(spark):
    rows = [("a.bad.example", 0)] * 60 + [("good.example", 1)] * 160 + [("x.poor.test", 0)] * 60
    outcomes = spark.createDataFrame(rows, "host string, good int")
    urls = ["http://new.bad.example/", "http://new.good.example/", "http://other.example/", "http://other.test/", "http://un.known/", "none"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, outcomes, []).collect()}
    assert got == {0: "block", 1: "allow", 2: "allow", 3: "block", 4: "allow", 5: "allow"}
    assert {r.verdict for r in judge_urls(pages, outcomes.limit(0), []).collect()} == {"allow"}


def test_quality_scores_separate_held_out_texts(spark):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).upper() + " !!! ###", i % 2) for i in range(200)] + [(200, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in score_quality(df.drop("label"), df.where("doc_id < 120").select("doc_id", "label")).collect()}
    assert len(scores) == 201 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(120, 200))
    one_class = score_quality(df.drop("label"), df.where("label = 1").select("doc_id", "label"))
    assert one_class.agg(F.min("score")).first()[0] > 0.5


def test_shingle_sets_handle_slices_of_arrow_arrays():
    from starload.llm.text_arrays import shingle_sets

    texts = pa.array(["skipped", "a b c d", None, "A B C D"])
    (shingles, bounds), = shingle_sets(texts.slice(1), 3)
    first, second, third = np.split(shingles, bounds[1:-1])
    assert len(first) == 2 and len(second) == 0 and (first == third).all()
