"""Batch jobs that publish their results.

Each job maintains its own store under the ``output`` folder, which defaults to a new folder on the
cluster's shared storage. Jobs validate their input before writing, are safe to rerun after an interruption,
and return rows read back from the published output.
"""
