"""Link analysis operators, implemented as DataFrame transformations.

The modules share these schemas:

* ``pages``: ``(page_id, title)``, one row per titled page.
* ``edges``: ``(src, dst)``, one row per link, including duplicates and self-links. A row with a
  null ``dst`` is not a link but a placeholder for a page that was read with an empty link list.
* ``links``: edges without those placeholder rows.
* a page set (``root``, ``base``, ``ids``): one row per ``page_id``.
"""
