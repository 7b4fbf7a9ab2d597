"""DataFrame-to-DataFrame transformations.

Unless documented otherwise, operators take the clean case table produced by
:func:`epitally.operators.cleaning.prepare`. The ``by`` argument, where present, lists the columns
to group by; leave it empty to compute the result over the entire input.
"""
