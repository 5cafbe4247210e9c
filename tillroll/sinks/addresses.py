"""Export a store's current outputs to stable paths for consumers that do not read release manifests.

A manifest in ``_published`` tracks the exported entries. Only tracked entries are replaced or retired, and their
previous contents are archived under ``_retired``. Nothing is deleted, and untracked files are never modified.
"""

import json
from collections.abc import Sequence
from functools import partial
from posixpath import basename

from tillroll.errors import SchemaMismatchError
from tillroll.filesystem import Folder
from tillroll.session import run_concurrently
from tillroll.sinks.csv_exports import (
    CONSOLIDATED_SUMMARY_OUTPUT,
    DAILY_SUMMARY_OUTPUT,
    REJECTS_OUTPUT,
    copy_rejects,
)
from tillroll.sinks.store import Store

CURRENT = "current"
SUMMARY_FILES = (DAILY_SUMMARY_OUTPUT, CONSOLIDATED_SUMMARY_OUTPUT)
REJECTS_FOLDER = f"{REJECTS_OUTPUT}.csv"


def export_current_outputs(
    store: Store, outputs: Sequence[str], location: str | None = None
) -> None:
    """Sync the given outputs to ``location``, which defaults to the store's ``current`` directory.

    Tables are exported as Parquet directories of the same name, rejects as ``rejects_items.csv``, and summary files
    under their existing names. Unchanged entries are skipped. An interrupted export is completed by the next call.
    """
    target = Folder(store.spark, location or f"{store.location}/{CURRENT}")
    manifests = target.find("_published/*.json")
    published = json.loads(target.read_text(manifests[-1])) if manifests else {}
    version = int(basename(manifests[-1]).removesuffix(".json")) + 1 if manifests else 1
    desired = {
        name: [output, paths]
        for output in outputs
        for name, paths in _get_export_paths(store, output).items()
    }
    changed = [name for name in desired if published.get(name) != desired[name]]
    stale = [
        name
        for name, (output, _) in published.items()
        if output in outputs and name not in desired
    ]
    if conflicts := [
        name for name in changed if name not in published and target.exists(name)
    ]:
        raise SchemaMismatchError(
            f"{target.location} already holds {', '.join(conflicts)} from somewhere else"
        )
    if not changed and not stale:
        return

    with target.staging() as staging_dir:

        def stage_output(output: str) -> None:
            for name in (name for name in changed if desired[name][0] == output):
                if output in SUMMARY_FILES:
                    target.write(
                        f"{staging_dir}/{name}", b"", followed_by=desired[name][1]
                    )
                elif output == REJECTS_OUTPUT:
                    copy_rejects(store, target.path(f"{staging_dir}/{name}"))
                else:
                    store.read(output).write.parquet(
                        target.path(f"{staging_dir}/{name}")
                    )

        run_concurrently(
            store.spark, *(partial(stage_output, output) for output in outputs)
        )
        pending = {
            name: [(published | desired)[name][0], None] for name in changed + stale
        }
        target.publish_text(
            f"_published/{version:010d}.json", json.dumps(published | pending)
        )
        for name in pending:
            if target.exists(name):
                target.rename(name, f"_retired/{version:010d}/{name}")
            if name in desired:
                target.rename(f"{staging_dir}/{name}", name)
    committed = {
        name: entry
        for name, entry in (published | desired).items()
        if name not in stale
    }
    target.publish_text(f"_published/{version + 1:010d}.json", json.dumps(committed))


def _get_export_paths(store: Store, output: str) -> dict[str, list[str]]:
    paths = store.paths(output)
    if output in SUMMARY_FILES:
        return {basename(path): [path] for path in paths}
    return {REJECTS_FOLDER if output == REJECTS_OUTPUT else output: paths}
