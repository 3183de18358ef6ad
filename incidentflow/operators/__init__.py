"""DataFrame-to-DataFrame operators: decoding, validation, window counts, ordering, geo and encoding."""
