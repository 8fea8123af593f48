"""Table maintenance: data layout, storage statistics, snapshots, exports and retention."""
