"""What the text queries return, column by column, on small made-up tables written for the test."""

from __future__ import annotations

import hashlib
import os
import re

from churnlab.llm import queries, token_files

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, match: str) -> bool:
    digits = re.sub(r"[^0-9]", "", match)
    return {"email": True, "ip": kind != "ip" or max(map(int, match.split("."))) <= 255,
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_columns_with_added_spans(spark, tmp_path):
    # Made-up addresses and numbers.
    texts = [None, "", "é a@b.co, 1.2.3.4 and 4111 1111 1111 1111; +1 222 333 4444", *(f"write mail: user{i}@example.org thanks" for i in range(20)),
             "zz@y.org write mail: john(at)ex2 thanks b@c.de"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    out = {r.doc_id: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        base = {k: [m.span() for m in re.finditer(p, text or "") if valid(k, m[0])] for k, p in PATTERNS.items()}
        every = {k: sorted(v + ([(21, 32)] if i == len(texts) - 1 and k == "email" else [])) for k, v in base.items()}
        listed = lambda spans: ",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found)
        assert [out[i][f"n_{k}"] for k in PATTERNS] == [len(v) for v in base.values()]
        assert out[i].base_sha256 == hashlib.sha256(listed(base).encode()).hexdigest()
        assert out[i].spans == listed(every)


def test_word_cache_stays_bounded_on_texts_without_blanks(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_BYTES", 200_000)
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i in range(12):
        texts = [chr(0x4E00 + i) * 20_000, f"plain words {i} again", f"one\n\n two\t{i}"]
        assert encoder.encode(texts) == encoder._ids(texts)
        # Besides the bound, a batch of its own: 20,000 characters of up to 20 bytes.
        assert sum(map(len, encoder.words.values())) < 200_000 + 400_000


def test_words_met_again_are_encoded_once(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_BYTES", 20_000)
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain, sent = encoder._ids, []
    monkeypatch.setattr(encoder, "_ids", lambda texts: sent.extend(texts) or plain(texts))
    for text in ("two frequent words", "two frequent words", " ".join(f"rare{i}" for i in range(1000)), "other words and frequent ones"):
        assert encoder.encode([text]) == plain([text])
    assert encoder.size < 20_000
    assert sum("frequent" in text for text in sent) == 1
