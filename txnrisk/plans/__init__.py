"""Jobs: each reads the feed tables of a lake folder and runs the operators."""
