"""Copying request results or URLs into storage in parallel, one status row per request.

The manifest is the latest attempt of every target that is neither stored nor completed, so
a rerun after a stop fetches only unfinished work.  Requests are spread over tasks by target.
Sources are ``http(s)`` addresses, local paths or any URI that PyArrow resolves (HDFS, S3, GCS,
...); a transfer that breaks off goes on where it stopped.  Results are written to a temporary
name first and renamed, so a task retried after a lost executor never leaves a partial file
under the final name.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from http.client import HTTPException
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.plans.downloads import resume_targets
from climgrid.session import stored

STATUS_SCHEMA = ("request_id long, target string, source string, destination string, "
                 "status string, n_bytes long, error string")
CHUNK_BYTES = 8 << 20
RETRIES, PAUSE_SECONDS, TIMEOUT_SECONDS = 5, 2.0, 120
#: Opens a source from a byte on; gives the stream and the size of the whole source, if known.
Transport = Callable[[str, int], tuple[BinaryIO, int | None]]


def fetch_manifest(requests: DataFrame, files: DataFrame, source: Callable[[DataFrame], Column]) -> DataFrame:
    """``request_id, target, source`` of the latest attempt of each target still to fetch.

    ``source`` maps the request columns to the location of the result (a staged result
    folder, a URL, ...).
    """
    latest = requests.groupBy("target").agg(
        F.max_by("request_id", F.struct("submitted_at", "request_id")).alias("request_id"))
    todo = resume_targets(requests, files).select("target")
    rows = requests.join(latest.join(todo, "target", "left_semi"), ["target", "request_id"], "left_semi")
    return rows.select("request_id", "target", source(rows).alias("source"))


def open_filesystem(path: str):
    """``(filesystem, path)`` for a local path, a ``file:`` URI or any URI PyArrow resolves."""
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def open_source(source: str, start: int) -> tuple[BinaryIO, int | None]:
    """Opens ``source`` from byte ``start`` on; raises ``FileNotFoundError`` if there is no such file."""
    if source.startswith(("http://", "https://")):
        return _open_url(source, start)
    fs, path = open_filesystem(source)
    info = fs.get_file_info(path)
    if not info.is_file:
        raise FileNotFoundError(f"no result at {source}")
    stream = fs.open_input_file(path)
    stream.seek(start)
    return stream, info.size


def _open_url(url: str, start: int) -> tuple[BinaryIO, int | None]:
    request = urllib.request.Request(url, headers={"Range": f"bytes={start}-"} if start else {})
    try:
        answer = urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as error:
        if error.code in (404, 410):
            raise FileNotFoundError(f"no result at {url}") from error
        if error.code < 500 and error.code not in (408, 429):
            raise ValueError(f"{url} answers {error.code}") from error
        raise
    length = answer.headers.get("Content-Length")
    resumed = start if answer.status == 206 else 0
    left = start - resumed  # a service that can't resume sends the file from its beginning again
    while left:
        skipped = len(answer.read(min(left, CHUNK_BYTES)))
        if not skipped:
            raise ConnectionError(f"{url} ends before byte {start}")
        left -= skipped
    return answer, None if length is None else resumed + int(length)


def chunks(source: str, transport: Transport = open_source, pause: float = PAUSE_SECONDS) -> Iterator[bytes]:
    """The bytes of ``source`` in order; a broken transfer is resumed, up to ``RETRIES`` times without progress."""
    done, size, failures = 0, None, 0
    while True:
        try:
            stream, total = transport(source, done)
            with stream:
                if size not in (None, total):
                    raise ValueError(f"{source} changed from {size} to {total} bytes during the transfer")
                size = total
                while chunk := stream.read(CHUNK_BYTES):
                    done, failures = done + len(chunk), 0
                    yield chunk
            if size is None or done == size:
                return
            raise ConnectionError(f"{source} broke off after {done} of {size} bytes")
        except FileNotFoundError:
            raise
        except (OSError, HTTPException):
            failures += 1
            if failures > RETRIES:
                raise
            time.sleep(pause * 2 ** (failures - 1))


def copy_one(source: str, destination: str, transport: Transport = open_source) -> tuple[str, int | None, str | None]:
    """Copy one file; returns ``(status, n_bytes, error)`` and never raises for one file."""
    import pyarrow.fs as pafs

    try:
        dst_fs, dst = open_filesystem(destination)
        info = dst_fs.get_file_info(dst)
        if info.type == pafs.FileType.File:
            return "exists", info.size, None
        parts = chunks(source, transport)
        first = next(parts, b"")  # a missing source leaves no folder behind
        parent = dst.rsplit("/", 1)[0]
        if parent:
            dst_fs.create_dir(parent, recursive=True)
        part = f"{dst}.part-{uuid.uuid4().hex}"
        written = len(first)
        with dst_fs.open_output_stream(part) as w:
            w.write(first)
            for chunk in parts:
                w.write(chunk)
                written += len(chunk)
        dst_fs.move(part, dst)
        return "copied", written, None
    except FileNotFoundError as exc:
        return "missing", None, str(exc)
    except Exception as exc:  # one failed copy is reported, the others go on
        return "failed", None, f"{type(exc).__name__}: {exc}"


def fetch_files(manifest: DataFrame, dest_root: str, parallelism: int | None = None,
                transport: Transport = open_source) -> DataFrame:
    """Copy every manifest row's ``source`` to ``dest_root/target``; one status row per request.

    Copying happens once, during the call; the returned rows are stored.  ``transport`` opens
    the sources; pass another one for services that need a login or their own protocol.
    """
    dest_root = dest_root.rstrip("/")
    n = parallelism or manifest.sparkSession.sparkContext.defaultParallelism

    def run(batches):
        for pdf in batches:
            out = []
            for rid, target, src in zip(pdf["request_id"], pdf["target"], pdf["source"]):
                dst = f"{dest_root}/{str(target).lstrip('/')}"
                status, size, err = copy_one(str(src), dst, transport)
                out.append((rid, target, src, dst, status, size, err))
            yield pd.DataFrame(out, columns=["request_id", "target", "source", "destination",
                                             "status", "n_bytes", "error"])

    return stored(manifest.repartition(n, "target").mapInPandas(run, STATUS_SCHEMA), "fetched")
