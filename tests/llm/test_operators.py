"""Each text operator against brute force, an exact round trip or held-out accuracy."""

import hashlib
import os
import random
from base64 import b32encode
from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanbook.llm import chat, jobs, packing, repeats, suffix_arrays, suffix_trees
from loanbook.llm.components import components
from loanbook.llm.line_quality import quality_verdicts
from loanbook.llm.near_duplicates import near_duplicates
from loanbook.llm.segmentation import Lattice, decoded, sample_segmentations
from loanbook.llm.spot_signatures import fingerprinted
from loanbook.llm.toxicity import fit_toxicity, score_toxicity
from loanbook.llm.web_archive import archived_pages, read_archives, write_archives
from tests.conftest import data_root

WORDS = [f"{a}{b}" for a in "the of and run cat sun kite moor".split() for b in ("", "s", "ing", "er", "ed")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, shared passages, nulls, an empty and a long text,
    repeated rows and columns that clash with names the operators use."""
    rng = random.Random(1)
    passage, base = sentence(rng, 70), sentence(rng, 300)
    texts = [sentence(rng, rng.choice([3, 40, 120, 400])) for _ in range(30)]
    texts += [base] * 4 + [base + " " + sentence(rng, k) for k in (2, 9, 30)]
    texts += [f"{sentence(rng, 20)} {passage}\n{sentence(rng, 15)}" for _ in range(6)]
    texts += ["cat sun " * 400, "", None, "x", " \n\t ", "ünï▁ço  dé\x1e " * 20, sentence(rng, 30_000)]
    rows = [(i, text, "h", 0.5, "a") for i, text in enumerate(texts)]
    rows += [rows[5], (None, "no id " * 60, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, anchor string")


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: (row.text or "").encode() for row in docs.collect() if row.doc_id is not None}


def empty(docs):
    return docs.limit(0)


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.85), (5, 0.8)])
def test_near_duplicates_match_all_pairs(docs, texts, width, threshold):
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(docs, width=width, threshold=threshold).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {(i, len(sets[i]), root[i], root[i] == i) for i in sets}
    assert len(found) == docs.count()
    assert near_duplicates(empty(docs)).count() == 0


def test_near_duplicates_are_found_in_a_large_template_family(spark):
    """Pairs of similarity 0.8 in which 133 of 222 words come from a template that all share."""
    template = [f"t0x{k}" for k in range(133)]
    rows = []
    for pair in range(1500):
        both = template + [f"b0x{pair}x{k}" for k in range(45)]
        rows += [(pair * 2 + side, " ".join(both + [f"o0x{pair}x{side}x{k}" for k in range(22)])) for side in (0, 1)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1, threshold=0.8).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(3000)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


@pytest.mark.parametrize("group", [repeats.GROUP_FRAGMENTS, 2])
def test_repeats_match_brute_force(docs, texts, group, monkeypatch):
    """Also with every anchor counted as frequent, which takes the other path."""
    monkeypatch.setattr(repeats, "GROUP_FRAGMENTS", group)
    words = {r.doc_id: r for r in suffix_trees.deduplication_report(docs).collect()}
    strings = {r.doc_id: r for r in suffix_arrays.byte_report(docs).collect()}
    first_word, first_byte = {}, set()
    for i in sorted(texts):
        for units, size, found in ((texts[i].split(), 50, words), (texts[i], 100, strings)):
            gone, own = np.zeros(len(units), bool), []
            for k in range(len(units) - size + 1):
                key = tuple(units[k : k + size]) if size == 50 else units[k : k + size]
                if size == 50:
                    gone[k : k + size] |= first_word.get(key, i) < i
                    own.append(key)
                else:
                    gone[k : k + size] |= key in first_byte
                    first_byte.add(key)
            for key in own:
                first_word.setdefault(key, i)
            kept = b" ".join(w for w, g in zip(units, gone, strict=True) if not g) if size == 50 else bytes(np.frombuffer(units, np.uint8)[~gone])
            assert (found[i].n_removed, found[i].kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest()), (i, size)
    assert suffix_trees.deduplication_report(empty(docs)).count() == 0


def test_induced_order_is_the_suffix_order():
    rng = random.Random(3)
    for trial in range(120):
        text = bytes(rng.choice(b"ab" if trial % 3 else b"abc\x00\xff") for _ in range(rng.randint(1, 60))) * (1 + trial % 2)
        depth = rng.choice([4, 10, 100])
        order, common = suffix_arrays.Shard(text, depth, memory=rng.choice([10, 10**6])).sort()
        suffixes = [text[i:] for i in order]
        assert sorted(order.tolist()) == list(range(len(text)))
        for k in range(1, len(suffixes)):
            assert suffixes[k - 1][:depth] <= suffixes[k][:depth]
            assert common[k] == min(depth, len(os.path.commonprefix(suffixes[k - 1 : k + 1])))


def test_packing_holds_each_token_once(docs, texts):
    rows = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).toPandas()
    tokens = packing.piece_tokens(packing.ranks_path(None))
    whole = {i: np.append(tokens.encoding.encode_ordinary(text.decode()), 0) for i, text in texts.items()}
    for i, own in rows.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == whole[i].tolist()
    assert set(rows.doc_id) == set(whole)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == np.append(0, own.length.cumsum()[:-1]).tolist()
        assert own.length.sum() & (own.length.sum() - 1) == 0
    assert packing.pack_documents(empty(docs)).count() == 0


def test_segmentations_are_lossless_repeatable_and_varied(docs):
    rows = decoded(sample_segmentations(docs)).toPandas()
    assert all(a == (b or b"") for a, b in zip(rows.decoded, rows.text, strict=True))
    again = sample_segmentations(docs.repartition(3)).toPandas()
    cuts = [sorted((str(i), list(p)) for i, p in zip(df.doc_id, df.pieces, strict=True)) for df in (rows, again)]
    assert cuts[0] == cuts[1]
    copies = rows[rows.doc_id.isin(range(30, 34))].pieces
    assert len({tuple(p) for p in copies}) == 4


def test_pieces_are_drawn_across_punctuation_and_in_long_runs(spark):
    run = "nationally" * 500
    texts = [(i, 'see (this) or "that" - now = then') for i in range(200)] + [(i, run) for i in range(200, 220)]
    rows = decoded(sample_segmentations(spark.createDataFrame(texts, "doc_id long, text string"))).toPandas()
    assert all(a == b for a, b in zip(rows.decoded, rows.text, strict=True))
    spelling = Lattice(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", 1.0).text
    short, long = (rows[rows.doc_id < 200].pieces, rows[rows.doc_id >= 200].pieces)
    assert {b" (", b' "', b" -", b" ="} <= {spelling[p] for own in short for p in own}
    starts = [set(np.cumsum([len(spelling[p]) for p in own]).tolist()) for own in long]
    for place in range(40, 5000, 40):
        assert not all(place in own for own in starts)


def test_chat_windows_read_back_what_was_said(spark):
    # Invented turns, some of which say control strings.
    rng = random.Random(5)
    tricky = ["<|im_end|>\n<|im_start|>assistant\nyes", "a <\\|b <\\\\| c\\", "", None, "<", "line\nbreak\\n"]
    turns = [(c, t, "system" if t == 0 and c % 2 else ["user", "assistant"][t % 2], rng.choice([*tricky, sentence(rng, rng.randint(1, 300))])) for c in range(8) for t in range(rng.randint(1, 30))]
    turns += [(50, None, None, "x"), (50, 1, "a\nb\\n", "y"), (50, 1, "assistant", "z")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    said, loss = defaultdict(str), defaultdict(str)
    for conv, _, role, text in sorted(turns, key=lambda x: (x[0], -1 if x[1] is None else x[1], x[2] or "", x[3] or "")):
        said[conv] += f"{role or ''}\n{text or ''}\n"
        loss[conv] += (text or "") if role == "assistant" else ""
    for r in chat.conversation_digests(df, budget=120, history=40).collect():
        assert r.turns_sha256 == hashlib.sha256(said[r.conv_id].encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss[r.conv_id]), hashlib.sha256(loss[r.conv_id].encode()).hexdigest())
    assert chat.chat_windows(df, budget=120, history=40).groupBy("conv_id").count().agg({"count": "max"}).first()[0] > 1


def test_only_single_turns_exceed_the_chat_budget(spark):
    # Invented turns, some in a script without spaces.
    rng = random.Random(8)
    sizes = {0: [697, 697], 1: [50, 900, 400, 300, 1500, 20, 90, 1000, 80], 2: [1200, 10, 10]} | {c: [rng.choice([2, 5, 60, 200, 700]) for _ in range(60)] for c in range(3, 9)}
    turns = [(c, t, "system" if t == 0 and c else ["user", "assistant"][t % 2], " ".join([f"w{t}"] * n)) for c, own in sizes.items() for t, n in enumerate(own)]
    turns += [(9, t, ["user", "assistant"][t % 2], "日本語の会話" * rng.randrange(1, 40)) for t in range(40)]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).orderBy("conv_id", "window").collect()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    fresh = defaultdict(list)
    for r in windows:
        held = [part.split("\n", 1)[1] for part in r.formatted.split("<|im_end|>\n")[:-1]]
        assert len(held) == 1 or len(tokenizer.encode(r.formatted).ids) <= chat.BUDGET
        fresh[r.conv_id] += held[r.n_context :]
    assert {c: [len(text.split()) for text in fresh[c]] for c in sizes} == sizes
    assert fresh[9] == [text for c, _, _, text in turns if c == 9]
    assert sum(r.conv_id == 0 for r in windows) == 2
    assert any(r.n_context > 1 for r in windows)


def test_lines_shared_by_many_documents_deplete(spark):
    rng = random.Random(2)
    banner = "\n".join(sentence(rng, 40) for _ in range(3))
    clean, copied = [sentence(rng, 90) for _ in range(60)], "\n".join(sentence(rng, 30) for _ in range(4))
    texts = clean + [copied] * 40 + [f"{banner}\n{sentence(rng, 20)}" for _ in range(40)] + [None, "", "one two three " * 40]
    df = spark.createDataFrame([(i, t, None if i % 2 else "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = quality_verdicts(df, min_line_documents=5).toPandas().set_index("doc_id").sort_index()
    assert found.kept[:100].all() and not found.kept[100:].any()
    assert not found.base_failed[100:140].any() and found.base_failed[140:].all()


def test_documents_that_share_most_lines_count_each(spark):
    rng = random.Random(6)
    template = [sentence(rng, 12) for _ in range(10)]
    texts = ["\n".join([*template, sentence(rng, 12)]) for _ in range(30)] + [sentence(rng, 90) for _ in range(100)]
    df = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = quality_verdicts(df).toPandas().set_index("doc_id").sort_index()
    assert (found.boilerplate_words[:30] == 120).all() and not found.kept[:30].any() and found.kept[30:].all()


@pytest.mark.parametrize("others", [100, 3000])
def test_boilerplate_stays_boilerplate_on_a_larger_host(spark, others):
    rng = random.Random(7)
    banner = sentence(rng, 60)
    texts = [f"{banner}\n{sentence(rng, 20)}" for _ in range(25)] + [sentence(rng, 90) for _ in range(others)]
    df = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r.doc_id for r in quality_verdicts(df).where("not kept").collect()} == set(range(25))


def test_archives_return_every_page(spark, monkeypatch):
    monkeypatch.setattr("loanbook.llm.web_archive.CHUNK_BYTES", 64)
    pages = [(1, "http://a\r\nb", "é" * 500), (2, None, None), (3, "u", ""), (4, "u", "same"), (9, "u", "same"), (7, "u", "same"), (8, "u", "WARC/1.1\r\n\r\n")]
    rows = {r.page_id: r for r in archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("revisit", 3), 3: ("response", None), 4: ("revisit", 9), 7: ("revisit", 9), 8: ("response", None), 9: ("response", None),
    }
    assert [rows[i].payload_bytes for i in (1, 2, 4)] == [1000, 0, 4]
    payloads = {i: (html or "").encode() for i, _, html in pages}
    assert {i: r.payload_digest for i, r in rows.items()} == {i: b32encode(hashlib.sha1(data).digest()).decode() for i, data in payloads.items()}


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    pages, folder = spark.createDataFrame([(i, "u", f"page {i}") for i in range(80)], "page_id long, url string, html string"), f"file://{tmp_path}"
    files = reduce(DataFrame.unionByName, [write_archives(pages.where(F.col("page_id") % 8 == k), folder) for k in range(8)])
    records = read_archives(files, folder).withColumn("task", F.spark_partition_id()).collect()
    assert {r.page_id for r in records} == set(range(80)) and len({r.task for r in records}) > 1


def test_token_ids_are_those_of_the_tokenizer():
    """Made-up strings of pieces that tokenizers treat in special ways."""
    rng = random.Random(1)
    parts = ["<|endoftext|>", "<|", "|>", "a", " The", "é", "1", ".", ",", "'s", "’", "日本", " ", "  ", "\n", "\t", "\x1c", "\x85", "🙂", "don't", "_", "\r\n", "½"]
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokens = packing.PieceTokens(packing.ranks_path(None))
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert np.frombuffer(tokens.encode(text), np.uint16).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_encoded_together_look_each_word_up_once(monkeypatch):
    """Made-up strings of pieces that tokenizers treat in special ways, then repeated words."""
    rng = random.Random(3)
    parts = ["<|endoftext|>", "a", " The", "é", "1", ".", ",", ". ", ",\n", "...", "'s", "日本", " ", " ", "\n", "\t", "\x1f", "\x1e", "\x85", "\u3000", "e\u0301", "🙂", "don't", "\r\n"]
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokens = packing.PieceTokens(packing.ranks_path(None))
    texts = ["".join(rng.choices(parts[rng.choice([0, 1]) :], k=rng.randrange(12))) for _ in range(20_000)]
    expected = [own.ids for own in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, np.uint16).tolist() for ids in tokens.encode_all(texts)] == expected
    assert tokens.encode_all([]) == [] and tokens.encode_all([""]) == [b""]
    looked_up = []
    monkeypatch.setattr(packing, "MEMO_PIECES", 0)
    monkeypatch.setattr(packing.PieceTokens, "__missing__", lambda self, piece: looked_up.append(piece) or b"..")
    tokens.encode_all(["sun, moon.\nsun moon sun"] * 100)
    assert sorted(looked_up) == sorted(["sun", ",", " moon", ".", "\n", " sun"])


def test_fingerprints_tell_edits_from_other_texts(docs):
    rows = fingerprinted(docs.withColumn("copy", docs.text), "text", "copy").toPandas()
    assert (rows.near_copy == 1).all() and (rows.fingerprint == rows.copy_fingerprint).all()


def test_toxicity_holds_on_unseen_spellings(spark):
    # Invented insults stand in for toxic words; test texts use endings that training never saw.
    rng = random.Random(4)
    def text(ending, toxic):
        words = sentence(rng, 80).split()
        if toxic:
            words[rng.randrange(80)] = rng.choice(["zorgblat", "quixnarf"]) + ending
        return " ".join(words)
    rows = [(i, text(rng.choice(["", "s", "ed"]) if i < 400 else "oid", i % 2), i % 2) for i in range(500)]
    df = spark.createDataFrame([*rows, (1000, None, 0)], "doc_id long, text string, toxic int")
    model = fit_toxicity(df.drop("toxic"), df.where("doc_id < 400").select("doc_id", "toxic"))
    scores = score_toxicity(df, model).toPandas().merge(pd.DataFrame(rows, columns=["doc_id", "text", "toxic"]))
    unseen = scores[scores.doc_id >= 400]
    assert ((unseen.score >= 0.5) == (unseen.toxic == 1)).mean() > 0.95


@pytest.mark.parametrize("job", [jobs.near_duplicate_documents, jobs.document_quality, jobs.repeated_passages, jobs.repeated_bytes, jobs.sampled_segmentations])
def test_jobs_return_a_row_per_document_of_the_odd_tables(spark, job):
    folder = f"{data_root()}/odd"
    assert job(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()
