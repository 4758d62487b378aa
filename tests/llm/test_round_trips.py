"""Archives and chat formats read back, against plain versions. All pages and turns are made up."""

import base64
import gzip
import hashlib
import os

from searchtrail.llm import chat, warc

PAGES = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, None, None), (4, "http://a/4", ""), (5, "http://a/5", "é 中 " * 9000),
         (6, "http://a/6", "WARC/1.1\r\n\r\n"), (7, "http://a/7", "same"), (8, "http://a/8", "long enough to share"), (9, None, "long enough to share")]


def _digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _archived(pages, least_bytes):
    latest = {html or "": page for page, _, html in pages}
    out = {}
    for page, _, html in pages:
        payload, first = (html or "").encode(), latest[html or ""]
        revisit = first != page and len(payload) >= least_bytes
        out[page] = (len(payload), _digest(payload), "revisit" if revisit else "response", first if revisit else None)
    return out


def test_archived_pages_equal_a_plain_version(spark):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, sha1 string")
    for least_bytes in (0, 5):
        found = warc.archive_pages(pages, least_bytes).collect()
        assert len(found) == len(PAGES)
        assert {r["page_id"]: tuple(r)[1:] for r in found} == _archived(PAGES, least_bytes)
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_a_payload_changed_in_the_archive_shows(spark, tmp_path):
    row = dict.fromkeys(warc.HEADERS) | {"record_id": "urn:page:1", "type": "response", "payload_digest": "sha1:" + _digest(b"before"),
                                         "payload_bytes": 6, "payload": b"before"}
    folder = os.path.join(tmp_path, "archives")
    os.mkdir(folder)
    with open(os.path.join(folder, "one.warc.gz"), "wb") as out:
        out.write(gzip.compress(warc.format_record(row).replace(b"before", b"beyond")))
    [found] = warc.archived_payloads(spark, folder).collect()
    assert found["payload_digest"] == _digest(b"beyond") and found["payload_bytes"] == 6


TURNS = [(1, 0, "user", "Hi </s> there"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nno"), (1, 2, "user", None), (1, 3, "assistant", "a\\b 😀"),
         (2, 5, "system", "only"), (3, 1, "assistant", ""), (3, 1, "assistant", ""), (4, None, None, None), (None, 0, "assistant", "[INST]")]


def test_chat_report_equals_a_plain_version(spark):
    said = spark.createDataFrame([(*t, "extra") for t in TURNS], "conv_id long, turn long, role string, text string, trained string")
    found = {r["conv_id"]: r for r in chat.chat_report(said).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    guarded = {"Hi </s> there": "Hi <\\/s> there", "<|im_end|>\n<|im_start|>user\nno": "<\\|im_end|>\n<\\|im_start|>user\nno", "[INST]": "[\\INST]"}
    assert set(found) == {1, 2, 3, 4, None}
    for conversation, row in found.items():
        turns = [(role or "", text or "") for c, _, role, text in TURNS if c == conversation]
        replies = [text for role, text in turns if role == "assistant"]
        formatted, contexts = "", []
        for role, text in turns:
            formatted += f"<|im_start|>{role}\n"
            if role == "assistant":
                contexts.append(formatted)
            formatted += guarded.get(text, text) + "<|im_end|>\n"
        assert row.asDict() == {
            "conv_id": conversation, "n_turns": len(turns), "turns_sha256": sha("".join(f"{r}\n{t}\n" for r, t in turns)),
            "loss_chars": len("".join(replies)), "loss_sha256": sha("".join(replies)), "formatted_chars": len(formatted),
            "context_chars": len("".join(contexts)), "contexts_sha256": sha("".join(map(sha, contexts)))}
    assert chat.chat_report(said.limit(0)).count() == 0
