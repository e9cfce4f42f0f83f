"""Publish a job's primary output in the output root, where it can be read without the commit manifest.

Output is written to its own staging directory and moved to the root after the commit. The previous version's
files are first moved back to their staging directory, where they are retained. Readers therefore never see both
versions together, and ``_SUCCESS`` exists only while the root contains one complete version.
"""

import re
import uuid

from tallyweave.sources.files import FileSystem

SUCCESS_MARKER = "_SUCCESS"

# A published file's name includes the name of its staging directory.
_MANAGED_FILE_PATTERN = re.compile(
    r"part-(?P<origin>[0-9]{10}-[0-9a-f]{8})-(?P<rest>.+)"
)


def require_only_managed_files(fs: FileSystem, output_dir: str) -> None:
    """Raise if ``output_dir`` contains unmanaged files, which readers would treat as part of the output."""
    if unmanaged := [
        name
        for name in fs.names(output_dir)
        if not _MANAGED_FILE_PATTERN.fullmatch(name)
    ]:
        raise ValueError(
            f"the output folder {output_dir} holds {unmanaged[0]}, which no job of this library put there"
        )


def publish_files(fs: FileSystem, output_dir: str, staging_dir: str) -> None:
    """Replace the files in ``output_dir`` with those from ``staging_dir``, resuming any interrupted publish."""
    table_dir, _, write_id = staging_dir.rpartition("/")
    published = filter(None, map(_MANAGED_FILE_PATTERN.fullmatch, fs.names(output_dir)))
    stale_files = [match for match in published if match["origin"] != write_id]
    pending_files = fs.names(staging_dir)
    if (stale_files or pending_files) and fs.exists(f"{output_dir}/{SUCCESS_MARKER}"):
        fs.rename(
            f"{output_dir}/{SUCCESS_MARKER}",
            f"{staging_dir}/_earlier-marker-{uuid.uuid4().hex}",
        )
    for match in stale_files:
        fs.rename(
            f"{output_dir}/{match[0]}",
            f"{table_dir}/{match['origin']}/part-{match['rest']}",
        )
    for name in pending_files:
        fs.rename(
            f"{staging_dir}/{name}",
            f"{output_dir}/part-{write_id}-{name.removeprefix('part-')}",
        )
    if not fs.exists(f"{output_dir}/{SUCCESS_MARKER}"):
        fs.create(f"{output_dir}/{SUCCESS_MARKER}", b"")


def get_published_glob(fs: FileSystem, output_dir: str, staging_dir: str) -> str | None:
    """Return a glob for the files already moved from ``staging_dir`` to ``output_dir``, or None if there are none."""
    prefix = f"part-{staging_dir.rpartition('/')[2]}-"
    return (
        f"{output_dir}/{prefix}*"
        if any(name.startswith(prefix) for name in fs.names(output_dir))
        else None
    )
