-- The text $1 without outer Unicode white space.
regexp_replace($1, '^[\pZ\x{09}-\x{0D}\x{85}]+|[\pZ\x{09}-\x{0D}\x{85}]+$', '', 'g')
