"""Aligned tokens and link counts against one text at a time."""

import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm import frequent, jobs
from marquee.llm.alignment import TokenizerFiles, align_texts

FOLDER = os.environ["TOKENIZER_DIR"]


def reference(texts):
    """(groups, links) of each text, found token by token."""
    a_model = Tokenizer.from_file(os.path.join(FOLDER, jobs.BYTE_TOKENS))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=os.path.join(FOLDER, jobs.PIECE_MODEL))
    shown = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b > 173]
    alphabet = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    for text in texts:
        if not text:
            yield "", []
            continue
        a = [(i, bytes(alphabet[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in b_model.encode(text):
            piece = b_model.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()))
        if not (" " + text).encode() == b"".join(t for _, t in a) == b"".join(t for _, t in b):
            yield "", []
            continue
        spans = []
        for side in (a, b):
            at, found = 0, []
            for i, token in side:
                found.append((i, at, at + len(token)))
                at += len(token)
            spans.append(found)
        cuts = sorted({end for _, _, end in spans[0]} & {end for _, _, end in spans[1]})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in spans))
            start = cut
        yield ";".join(groups), [(i, j) for i, s, e in spans[0] for j, u, v in spans[1] if s < v and u < e]


def sample_texts():
    rng = random.Random(5)
    words = ["alignment", "tokenisation", "straße", "naïveté", "日本語", "🙂", "\n", "  ", "don't", "12345", "</s>", "<|endoftext|>", "\x00", "the", "of"]
    texts = [None, "", " ", "a ▁ b", "the", "the", "  two  spaces ", "é" * 40]
    return texts + [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(150)] + ["the tokenisation of " * 4000]


def test_equals_one_text_at_a_time(spark, tmp_path, monkeypatch):
    texts = sample_texts()
    want = list(reference(texts[:-1]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    files = TokenizerFiles.read(os.path.join(FOLDER, jobs.BYTE_TOKENS), os.path.join(FOLDER, jobs.PIECE_MODEL))
    got = {r.doc_id: r for r in align_texts(docs, files).collect()}
    assert len(got) == len(texts) and got[len(texts) - 1].n_a > 10_000
    for n, (groups, links) in enumerate(want):
        assert got[n].groups == groups, texts[n]
        assert (got[n].n_links, got[n].n_groups) == (len(links), groups.count(";") + bool(groups))

    docs.where(F.col("doc_id") < len(want)).write.parquet(f"{tmp_path}/documents.parquet")
    counts = Counter(link for _, links in want for link in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for most in (0, 40, 1 << 17):
        monkeypatch.setattr(frequent.frequent_keys, "__defaults__", (most,))
        for row in jobs.token_alignment(spark, str(tmp_path)).collect():
            links = want[row.doc_id][1]
            assert row.count_sum == sum(counts[link] for link in links)
            assert row.n_best == sum(counts[link] == best[link[0]] for link in links)
            assert (row.groups_sha256 == "") == (row.n_a == 0)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.token_alignment(spark, str(tmp_path)).count() == 0
