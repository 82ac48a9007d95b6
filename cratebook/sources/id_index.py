"""An index of a catalog's normalized names and maximum IDs, stored with it for the next load."""

from functools import partial

from pyspark.sql import DataFrame

from cratebook.operators import keys
from cratebook.operators.changes import Change, insert, overwrite
from cratebook.schema import ARTIST, TRACK
from cratebook.sources.store import TableStore
from cratebook.workspace import run_concurrently, materialize

_PROGRESS_KEY = "id_index"
_INDEX_BUILDERS = {ARTIST.name: keys.known_artists, TRACK.name: keys.known_titles}


class IdIndex:
    """ID lookups for a store's ``artists`` and ``titles``, from ``artist_keys`` and ``track_keys``.

    If another job has changed the artists or tracks since the last load, ``current`` is false
    and the index is rebuilt.
    """

    def __init__(self, store: TableStore):
        self._store = store
        metadata = store.progress.get(_PROGRESS_KEY, {"version": -1})
        self.current = not any(
            store.changed_since(name, metadata["version"]) for name in _INDEX_BUILDERS
        )

        def load_known_ids(name: str) -> keys.KnownIds:
            if self.current:
                return keys.KnownIds(store.read(f"{name}_keys"), metadata[name])
            rebuilt_index = _INDEX_BUILDERS[name](
                store.catalog_or_empty().tables()[name]
            )
            return (
                rebuilt_index
                if rebuilt_index.highest is None
                else rebuilt_index._replace(ids=materialize(rebuilt_index.ids))
            )

        self.artists, self.titles = map(load_known_ids, _INDEX_BUILDERS)

    def extended(
        self, artists_df: DataFrame, titles_df: DataFrame
    ) -> tuple[list[Change], dict]:
        """Return the index changes and progress to commit for artists and titles with IDs."""
        changes, max_id_tasks = [], []
        for name, index, df in zip(
            _INDEX_BUILDERS, (self.artists, self.titles), (artists_df, titles_df)
        ):
            new_ids_df = df.filter("is_new").select(index.ids.columns)
            if self.current:
                changes.append(insert(f"{name}_keys", new_ids_df))
            else:
                changes.append(overwrite(f"{name}_keys", index.ids.union(new_ids_df)))
            max_id_tasks.append(partial(index.highest_with, new_ids_df))
        max_ids = dict(
            zip(_INDEX_BUILDERS, run_concurrently(self._store.spark, *max_id_tasks))
        )
        return changes, {_PROGRESS_KEY: {"version": self._store.version + 1, **max_ids}}
