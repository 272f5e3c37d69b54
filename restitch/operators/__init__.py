"""DataFrame transformations.

Most operators produce or consume *changes*: CDC records with an ``op`` (``'c'`` insert, ``'u'`` update, ``'d'``
delete) and the structs ``before`` and ``after``, where the missing side is null. Source columns are nested in
those structs, so they can have any name.

Most operators are lazy. Those that iterate, check for duplicate keys or join catalog metadata trigger Spark jobs
when called.
"""
