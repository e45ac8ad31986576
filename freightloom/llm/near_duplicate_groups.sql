with recursive split as (
    select
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) as words
    from documents
), shingles as (
    select distinct
        doc_id,
        unnest([
            array_to_string(words[n:n + 4], ' ') for n in range(1, greatest(len(words) - 3, 2))
        ]) as shingle
    from split
    where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents left join shingles using (doc_id)
    group by doc_id
), pairs as (
    select one.doc_id, other.doc_id as other_id, count(*) as shared
    from shingles one join shingles other using (shingle)
    group by all
), links as (
    select one.doc_id, other_id
    from pairs join sizes one using (doc_id) join sizes other on other.doc_id = other_id
    where 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
), reached as (
    select doc_id, doc_id as other_id from documents
    union
    select reached.doc_id, links.other_id from reached join links on links.doc_id = reached.other_id
)
select doc_id, n_shingles, min(other_id) as component_id
from sizes join reached using (doc_id)
group by all
