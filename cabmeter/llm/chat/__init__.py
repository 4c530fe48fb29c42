"""Chat formatting: ``syntax`` parses a template, ``compiler`` compiles it to closures, ``formatting`` runs them."""
