"""The daily job: from raw box snapshots to the published lifecycle report."""
