"""Transfers that break off go on where they stopped; no server is contacted."""

import email
import io
import urllib.request
from urllib.response import addinfourl

import pytest

from climgrid.sources import fetch

CONTENT = bytes(range(256)) * 40


class Breaking(io.BytesIO):
    """Fails after 3000 bytes, as a lost connection does."""

    def read(self, size=-1):
        if self.tell() >= 3000:
            raise ConnectionResetError("connection lost")
        return super().read(min(size, 1000))


def breaking(source, start):
    return Breaking(CONTENT[start:]), len(CONTENT)


def ending_early(source, start):
    return io.BytesIO(CONTENT[start:start + 4000]), len(CONTENT)


@pytest.mark.parametrize("transport", [breaking, ending_early])
def test_broken_transfers_are_resumed(transport):
    assert b"".join(fetch.chunks("service", transport, pause=0)) == CONTENT


def test_a_transfer_without_progress_fails():
    asked = []

    def dead(source, start):
        asked.append(start)
        raise TimeoutError("no answer")

    with pytest.raises(TimeoutError):
        list(fetch.chunks("service", dead, pause=0))
    assert asked == [0] * (fetch.RETRIES + 1)


def test_a_source_that_changes_is_refused():
    with pytest.raises(ValueError, match="changed"):
        list(fetch.chunks("service", lambda s, start: (io.BytesIO(b"x" * 10), 100 + start), pause=0))


class Service(urllib.request.HTTPSHandler):
    """Answers in place of a web service, the first time with half of the file."""

    def __init__(self, resumes):
        super().__init__()
        self.resumes, self.asked = resumes, []

    def https_open(self, request):
        wanted = request.get_header("Range")
        self.asked.append(wanted)
        start = int(wanted[6:-1]) if wanted and self.resumes else 0
        code = 404 if "missing" in request.full_url else 206 if start else 200
        stop = len(CONTENT) if wanted else len(CONTENT) // 2
        answer = addinfourl(io.BytesIO(CONTENT[start:stop]), email.message_from_string(
            f"Content-Length: {len(CONTENT) - start}"), request.full_url, code)
        answer.msg = ""
        return answer


@pytest.mark.parametrize("resumes", [True, False])
def test_web_addresses(tmp_path, monkeypatch, resumes):
    service = Service(resumes)
    monkeypatch.setattr(urllib.request, "_opener", urllib.request.build_opener(service))
    monkeypatch.setattr(fetch.time, "sleep", lambda seconds: None)
    target = tmp_path / "year" / "sst.nc"
    assert fetch.copy_one("https://example.org/sst.nc", str(target)) == ("copied", len(CONTENT), None)
    assert target.read_bytes() == CONTENT
    assert service.asked == [None, f"bytes={len(CONTENT) // 2}-"]
    assert fetch.copy_one("https://example.org/missing.nc", str(tmp_path / "none" / "x.nc"))[0] == "missing"
    assert not (tmp_path / "none").exists()


def test_status_of_each_request(spark, tmp_path):
    (tmp_path / "result").write_bytes(CONTENT)
    (tmp_path / "empty").write_bytes(b"")
    rows = [(1, "a/x.nc", f"file://{tmp_path}/result"), (2, "a/y.nc", str(tmp_path / "empty")), (3, "b/z.nc", str(tmp_path / "none"))]
    manifest = spark.createDataFrame(rows, "request_id long, target string, source string")
    expected = {(1, "copied", len(CONTENT)), (2, "copied", 0), (3, "missing", None)}
    got = fetch.fetch_files(manifest, str(tmp_path / "storage"))
    assert {(r.request_id, r.status, r.n_bytes) for r in got.collect()} == expected
    assert (tmp_path / "storage/a/x.nc").read_bytes() == CONTENT
    again = fetch.fetch_files(manifest, str(tmp_path / "storage"))
    assert {(r.request_id, r.status) for r in again.collect()} == {(1, "exists"), (2, "exists"), (3, "missing")}
    assert [p.name for p in (tmp_path / "storage").rglob("*") if "part-" in p.name] == []
