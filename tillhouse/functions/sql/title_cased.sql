array_to_string(
    list_transform(string_split(lower(trim($value, ' ')), ' '), lambda word: upper(word[1:1]) || word[2:]), ' '
)
