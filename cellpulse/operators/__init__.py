"""Table operators: lazy DataFrame -> DataFrame functions over activity records."""
