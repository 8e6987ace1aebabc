"""DataFrame-to-DataFrame operators: snapshot join, history merge, spells, panels."""
