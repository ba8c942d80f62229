"""Tests that task output files stay consistent when a task fails and is retried."""

import pytest

from flightmart.llm.workers import open_file, published_file


def test_file_is_published_only_on_success_and_overwritten_on_retry(tmp_path):
    uri = f"file:{tmp_path}/part 0"
    with pytest.raises(OSError, match="lost"), published_file(uri) as stream:
        stream.write(b"half")
        raise OSError("lost on purpose")
    assert not list(tmp_path.glob("part*"))
    for _ in range(2):
        with published_file(uri) as stream:
            stream.write(b"whole")
    with open_file(uri) as reader:
        assert reader.read() == b"whole"
