"""Batch jobs: Bronze to Silver, Silver to Gold, and the audited pipeline that runs them in sequence."""
