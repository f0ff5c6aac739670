"""Small JSON metadata values stored alongside the tables, such as a policy or a streaming query ID."""

import json

from caudal.storage.locations import Location


class StoredValue:
    """A JSON value stored as one file per version, so updates are atomic and history is preserved."""

    def __init__(self, history_dir: Location):
        self._history = history_dir

    def read(self) -> dict | None:
        """Return the latest value, or None if nothing has been written."""
        versions = self._history.names()
        return (
            json.loads((self._history / versions[-1]).read_text()) if versions else None
        )

    def write(self, value: dict) -> None:
        """Write a new version if the value has changed."""
        content = json.dumps(value)
        if json.loads(content) != self.read():
            version_file = self._history / f"{len(self._history.names()) + 1:08d}.json"
            staging_file = version_file.draft()
            staging_file.write_text(content)
            staging_file.rename(version_file)
