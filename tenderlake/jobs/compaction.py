"""Small-file compaction to keep reads fast on tables that are loaded daily."""

from tenderlake.sources.table import TARGET_FILE_BYTES, Table


def compact(table: Table, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact files smaller than half of ``file_bytes`` into files of about ``file_bytes``.

    Larger files are never rewritten, and a load in which they make up at least half the files is
    skipped. Rows are unchanged. Readers see the old files until all new ones are written, so a
    failure leaves the table intact, and incrementally merged marts need no rebuild.
    """
    folders = []
    small_file_sizes = []
    retained_paths = []
    for folder in table.version().folders:
        file_sizes = table.folder(folder).files()
        large_paths = [
            path for path, size in file_sizes.items() if 2 * size >= file_bytes
        ]
        if 2 * len(large_paths) < len(file_sizes):
            folders.append(folder)
            small_file_sizes += [
                size for size in file_sizes.values() if 2 * size < file_bytes
            ]
            retained_paths += large_paths
    if len(small_file_sizes) > 1:
        table.merge(folders, file_bytes, spare=retained_paths)
