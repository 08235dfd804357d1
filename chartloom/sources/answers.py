"""Answers of outside services, kept as one file per request on shared storage.

A request that has an answer is never sent again, whether its task was repeated or
its whole run."""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from dataclasses import dataclass

import pyarrow.fs as pafs


@dataclass(frozen=True)
class AnswerFiles:
    folder: str

    def _path(self, kind: str, ids: list[str]) -> tuple[pafs.FileSystem, str]:
        folder = "file:///" + self.folder[5:].lstrip("/") if self.folder.startswith("file:") else self.folder
        fs, path = pafs.FileSystem.from_uri(folder if "://" in folder else os.path.abspath(folder))
        return fs, f"{path}/{kind}/{hashlib.sha256(','.join(ids).encode()).hexdigest()}.json"

    def get(self, kind: str, ids: list[str]) -> list | None:
        """The kept answer to a request, or None."""
        fs, path = self._path(kind, ids)
        if fs.get_file_info(path).type == pafs.FileType.NotFound:
            return None
        with fs.open_input_stream(path) as source:
            return json.loads(source.read())

    def put(self, kind: str, ids: list[str], items: list) -> None:
        """Keep an answer; its file appears whole."""
        fs, path = self._path(kind, ids)
        fs.create_dir(os.path.dirname(path), recursive=True)
        part = f"{path}.{uuid.uuid4().hex}"
        with fs.open_output_stream(part) as out:
            out.write(json.dumps(items).encode())
        fs.move(part, path)
