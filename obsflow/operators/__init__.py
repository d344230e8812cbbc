"""DataFrame-to-DataFrame transformations.

They are lazy, except those that iterate or read an intermediate result several times. These materialize
that result in the shared work directory (see ``obsflow.workspace``).
"""
