"""Test CLI jobs chained through their input and output directories."""

import pandas as pd

from tests.llm.support import reference_token_ids
from tickframe.llm.__main__ import main
from tickframe.llm.token_counts import TokenRollup
from tickframe.llm.token_shards import TokenShards
from tickframe.llm.tokenizing import BYTE_BPE, TokenizerFile


def test_redacted_text_is_sharded_and_counted(spark, tmp_path):
    raw = {
        "doc_id": [7],
        "text": ["Ask someone@example.org"],
        "lang": ["en"],
        "source": ["web"],
    }
    pd.DataFrame(raw).to_parquet(tmp_path / "raw")
    clean_dir = f"{tmp_path}/clean"
    tokenizer_arg = f"--tokenizer={BYTE_BPE}"
    main(["redact", f"{tmp_path}/raw", clean_dir], spark)
    main(["shard", clean_dir, f"{tmp_path}/shards", tokenizer_arg, "--end-id=0"], spark)
    main(["count", clean_dir, f"{tmp_path}/totals", tokenizer_arg, "--batch=1"], spark)

    ids = reference_token_ids(TokenizerFile.load(BYTE_BPE), "Ask <EMAIL>")
    assert TokenShards(spark, f"{tmp_path}/shards").documents().first().token_ids == [
        *ids,
        0,
    ]
    assert TokenRollup(spark, f"{tmp_path}/totals").totals().first().n_tokens == len(
        ids
    )


def test_manifest_verification_detects_changed_documents(spark, tmp_path, capsys):
    raw = pd.DataFrame({"doc_id": [1, 2], "text": ["One", "Two"]})
    raw = raw.assign(lang="en", source="web", n_chars=3)
    raw.to_parquet(tmp_path / "raw")
    raw.replace("Two", "Too").to_parquet(tmp_path / "later")
    main(["manifest", f"{tmp_path}/raw", f"{tmp_path}/sealed"], spark)
    main(
        [
            "verify",
            f"{tmp_path}/later",
            f"{tmp_path}/out",
            f"--manifest={tmp_path}/sealed",
        ],
        spark,
    )
    report = pd.read_parquet(tmp_path / "out").set_index("doc_id")
    assert report.verified.to_dict() == {1: True, 2: False}
    assert report.folded_root[1] == capsys.readouterr().out.strip()

    manifest_arg = f"--manifest={tmp_path}/sealed"
    main(["changes", f"{tmp_path}/later", f"{tmp_path}/changes", manifest_arg], spark)
    assert pd.read_parquet(tmp_path / "changes").values.tolist() == [
        [2, "web", "changed"]
    ]
