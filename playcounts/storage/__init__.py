"""Output storage: plain directories, batch directories, updatable tables, and scratch space.

This package never deletes or overwrites pre-existing data. It only removes directories that the
current run created for its own use.
"""
