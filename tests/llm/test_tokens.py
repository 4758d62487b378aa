"""Token ids of texts that are hard on a splitter. All texts are made up."""

import os

from tokenizers import Tokenizer

from searchtrail.llm import packing, tokens


def test_long_runs_of_white_space(spark):
    text = "before" + " " * 1_000_000 + "after <|endoftext|>\n\n"
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_VOCABULARY))
    ids = whole.encode(text, add_special_tokens=False).ids
    assert tokens.encoder()(text) == ids
    pieces = packing.pack_documents(spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string"))
    assert pieces.where("doc_id = 1").agg({"length": "sum"}).first()[0] == len(ids) + 1
