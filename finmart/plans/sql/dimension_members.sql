SELECT dimension, member, first_batch FROM members
