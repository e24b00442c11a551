"""Round-trip tests for counting tokens per document in separator-delimited binary files."""

import random
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pytest

from landfall.llm.token_counts import count_tokens
from tests.support import session_settings

SEPARATOR = 0x0101


def write_tokens(
    path: Path, lengths: list[int], token_bytes: int, terminated: bool = True
) -> list:
    """Write synthetic documents to a token file and return the expected output rows.

    Adjacent token IDs form the separator's bytes across their boundary, to catch unaligned matches.
    """
    tokens, expected = [], []
    for doc_index, length in enumerate(lengths):
        has_separator = terminated or doc_index < len(lengths) - 1
        expected.append((path.name, doc_index, len(tokens), length, has_separator))
        tokens += ([0x0100, 0x0001] * length)[:length] + [SEPARATOR] * has_separator
    path.write_bytes(np.array(tokens, f"<u{token_bytes}").tobytes())
    return expected


@pytest.mark.parametrize("token_bytes, block_tokens", [(2, 4), (4, 1 << 20)])
def test_finds_documents_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    lengths = random.Random(1).choices(range(12), k=200)
    expected = [
        *write_tokens(tmp_path / "a name with 100% spaces.bin", lengths, token_bytes),
        *write_tokens(tmp_path / "empty.bin", [], token_bytes),
        *write_tokens(tmp_path / "long.bin", [3, 9000, 0, 0, 3], token_bytes),
        *write_tokens(
            tmp_path / "unfinished.bin", [3, 8], token_bytes, terminated=False
        ),
    ]

    actual = count_tokens(
        spark, str(tmp_path), SEPARATOR, token_bytes, block_tokens
    ).collect()

    assert (
        sorted((unquote(Path(row.path).name), *row[1:]) for row in actual) == expected
    )


def test_reads_from_hadoop_filesystem(spark, tmp_path):
    expected = write_tokens(tmp_path / "a.bin", [3, 0, 9], 2, terminated=False)
    mount_config = {"fs.viewfs.mounttable.tokens.link./in": tmp_path.as_uri()}

    with session_settings(spark, mount_config):
        actual = count_tokens(
            spark, "viewfs://tokens/in", SEPARATOR, block_tokens=4
        ).collect()

    assert sorted((Path(row.path).name, *row[1:]) for row in actual) == expected


def test_rejects_file_with_truncated_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes(3))
    with pytest.raises(ValueError, match="cut.bin"):
        count_tokens(spark, str(tmp_path), SEPARATOR)


def test_empty_directory(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR).count() == 0
